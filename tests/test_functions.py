from datetime import date, datetime

from pyspark.sql import functions as F

from tests.support import frame
from tunemart.functions import epoch, events, text


def evaluate_expression(spark, schema, expression, inputs):
    input_df = frame(spark, schema, [(value,) for value in inputs])
    return dict(input_df.select("*", expression).collect())


def test_event_time_truncates_toward_zero_and_is_null_out_of_range(spark):
    expected = {
        1_541_246_400_999: datetime(2018, 11, 3, 12),
        -999: datetime(1970, 1, 1),
        -1000: datetime(1969, 12, 31, 23, 59, 59),
        epoch.MIN_EPOCH_MS: datetime(1, 1, 1),
        epoch.MAX_EPOCH_MS: datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [epoch.MIN_EPOCH_MS - 1, epoch.MAX_EPOCH_MS + 1, -(2**63), 2**63 - 1, None]
        ),
    }
    assert (
        evaluate_expression(spark, "ts bigint", epoch.event_time("ts"), expected)
        == expected
    )
    expected_dates = {ts: time and time.date() for ts, time in expected.items()}
    assert (
        evaluate_expression(spark, "ts bigint", epoch.event_date("ts"), expected)
        == expected_dates
    )


def test_event_time_preserves_hour_in_session_time_zone_dst_gap(spark):
    expected = {1_520_735_400_000: datetime(2018, 3, 11, 2, 30)}
    assert (
        evaluate_expression(spark, "ts bigint", epoch.event_time("ts"), expected)
        == expected
    )


def test_period_start_aligns_to_period_length_before_and_after_epoch(spark):
    expected = {
        1_541_246_399_999: datetime(2018, 11, 3, 6),
        -1000: datetime(1969, 12, 31, 18),
    }
    assert (
        evaluate_expression(
            spark, "ts bigint", epoch.period_start("ts", hours=6), expected
        )
        == expected
    )


def test_weeks_begin_on_monday(spark):
    expected = {
        date(2018, 11, 4): date(2018, 10, 29),
        date(2018, 11, 5): date(2018, 11, 5),
    }
    assert (
        evaluate_expression(spark, "day date", epoch.week_start(F.col("day")), expected)
        == expected
    )


def test_user_id_parses_only_integers_with_optional_space_padding(spark):
    expected = {
        "7": 7,
        "007": 7,
        " 7 ": 7,
        "+7": 7,
        "-7": -7,
        "5000000000": 5_000_000_000,
    }
    expected |= dict.fromkeys(
        ["", " ", "\t7", "7\n", "7.0", "7e0", "undefined", "9" * 19, "٧", None]
    )
    assert (
        evaluate_expression(spark, "userid string", events.user_id(), expected)
        == expected
    )


def test_to_finite_number_parses_only_finite_decimals(spark):
    expected = {"1.5": 1.5, "-.5": -0.5, "5.": 5.0, "1e2": 100.0}
    expected |= dict.fromkeys(
        ["", "n/a", "12,5", "NaN", "Infinity", "1e999", "1d", "0x1p3", "\t1", None]
    )
    assert (
        evaluate_expression(
            spark, "value string", text.to_finite_number(F.col("value")), expected
        )
        == expected
    )


def test_fill_blank_replaces_blanks_but_preserves_tabs_and_padding(spark):
    expected = {None: "?", "": "?", "  ": "?", "\t": "\t", " Oslo ": " Oslo "}
    assert (
        evaluate_expression(
            spark, "value string", text.fill_blank(F.col("value"), "?"), expected
        )
        == expected
    )
