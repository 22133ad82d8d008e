"""Constants and column expressions for staged events and loaded song plays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemart.functions.text import fill_blank, to_integer

# Values of `page`, `auth` and `level` that the app sends.
PLAY_PAGE = "NextSong"
ADVERT_PAGE = "Advert"
OFFER_PAGE = "Upgrade"
UPGRADE_PAGE = "ConfirmUpgrade"
CLOSE_ACCOUNT_PAGE = "CloseAccount"
ERROR_PAGE = "Error"
FEEDBACK_PAGES = ("Like", "Dislike", "AddToList")
LOGGED_IN = "Logged In"
FREE = "free"
PAID = "paid"

# Warehouse placeholders for missing locations and coordinates.
UNKNOWN_LOCATION = "Unknown"
UNKNOWN_COORDINATE = "-9999"


def on_page(page: str) -> Column:
    """Return whether a staged event's page matches `page` exactly."""
    return F.col("page") == page


def is_play() -> Column:
    """Return whether a staged event is a song play."""
    return on_page(PLAY_PAGE)


def is_logged_in() -> Column:
    """Return whether a staged event comes from a logged-in user."""
    return F.col("auth") == LOGGED_IN


def user_id() -> Column:
    """Parse a staged event's user ID; null for guests and values that are not valid 64-bit integers."""
    return to_integer(F.trim("userid")).alias("user_id")


def played_title() -> Column:
    """Return the trimmed title of a staged play, used as a join key to the song dimension."""
    return F.trim("song").alias("title")


def play_date() -> Column:
    """Return the date of a loaded play."""
    return F.col("creation_timestamp").cast("date").alias("play_date")


def listener_location() -> Column:
    """Return the user location of a loaded play, or `UNKNOWN_LOCATION` if it is null or blank."""
    return fill_blank(F.col("user_location"), UNKNOWN_LOCATION).alias("location")
