"""Forecast of next week's daily plays per listener location, using a linear trend with weekday effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import listener_location, play_date
from tunemart.schemas import BIGINT, DATE, DOUBLE, TEXT, record
from tunemart.session import create_literal_df, materialize_measuring

FORECAST_SCHEMA = record(
    location=TEXT, forecast_date=DATE, history_plays=BIGINT, forecast=DOUBLE
)
MIN_HISTORY_DAYS = 14
MIN_FORECAST = 0.01


def forecast_plays(plays: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Forecast daily plays per location from a least-squares fit with one slope and an intercept per weekday.

    All locations share one date range, so the fit has a closed form using only sums over days with plays:
    the slope comes from regressing plays on the day index, centred within each weekday. Days without
    plays are implicit zeros and need no rows.
    """
    valid_plays = plays.dropna(subset="creation_timestamp")
    daily_counts = valid_plays.groupBy(
        listener_location(), F.unix_date(play_date()).alias("day")
    ).count()
    history, bounds = materialize_measuring(
        daily_counts, first=F.min("day"), last=F.max("day")
    )
    num_days = 0 if bounds["first"] is None else bounds["last"] - bounds["first"] + 1
    if num_days < MIN_HISTORY_DAYS:
        return create_literal_df(plays.sparkSession, [], FORECAST_SCHEMA)

    # `t` is the zero-based day index, so t % 7 identifies the weekday.
    weekday_count = f"(({num_days} + 6 - t % 7) DIV 7)"
    centred_t = f"(t - t % 7 - 3.5D * ({weekday_count} - 1))"
    sum_of_squares = sum(
        49 * n * (n**2 - 1) / 12
        for n in ((num_days + 6 - weekday) // 7 for weekday in range(7))
    )
    weekday_totals = ", ".join(
        f"sum(if(t % 7 = {weekday}, count, 0))" for weekday in range(7)
    )
    fits = (
        history.withColumn("t", F.col("day") - bounds["first"])
        .groupBy("location")
        .agg(
            F.expr("sum(count) AS history_plays"),
            F.expr(f"sum(count * {centred_t}) / {sum_of_squares}D AS slope"),
            F.expr(f"array({weekday_totals}) AS totals"),
        )
    )
    return fits.withColumn(
        "t", F.expr(f"explode(sequence({num_days}, {num_days + days_ahead - 1}))")
    ).selectExpr(
        "location",
        f"date_from_unix_date(t + {bounds['first']}) AS forecast_date",
        "history_plays",
        f"greatest(totals[t % 7] / {weekday_count} + slope * {centred_t}, {MIN_FORECAST}D) AS forecast",
    )
