"""Tests for column expression edge cases and date arithmetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.types import DateType, IntegerType, TimestampNTZType

from cartcast.functions.arithmetic import log_score, divide_or_infinity
from cartcast.functions.events import age_days
from cartcast.functions.parsing import parse_field
from cartcast.periods import Cutoff, Period
from tests.compare import create_df, settings


def evaluate_expression(spark, expression, schema, rows):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def test_division_by_zero_preserves_sign(spark):
    rows = [(1, 4), (3, 0), (-3, 0), (0, 0), (None, 0), (1, None)]
    assert evaluate_expression(
        spark, divide_or_infinity("a", "b"), "a BIGINT, b BIGINT", rows
    ) == [0.25, math.inf, -math.inf, None, None, None]


def test_log_of_zero_is_negative_infinity(spark):
    assert evaluate_expression(
        spark, log_score("s"), "s DOUBLE", [(1.0,), (0.0,), (-1.0,)]
    ) == [0, -math.inf, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Havana", "Australia/Lord_Howe"])
def test_age_days_ignores_session_time_zone(spark, zone):
    timestamps = [
        "2018-04-08 23:00",
        "2018-04-08 00:00",
        "2018-03-11 00:00",
        "2018-03-11 00:30",
        "2018-03-10 23:30",
    ]
    rows = [(datetime.fromisoformat(timestamp),) for timestamp in timestamps]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(
            spark, age_days(date(2018, 4, 9)), "action_time TIMESTAMP_NTZ", rows
        ) == [0, 1, 29, 28, 29]


# The fields that map to None are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        (
            IntegerType(),
            {
                "-07.0": -7,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "+7": None,
                "7\n": None,
                "": None,
            },
        ),
        (
            DateType(),
            {
                "2016-02-29": date(2016, 2, 29),
                "2018-02-29": None,
                "2018-02": None,
                "0000-01-01": None,
            },
        ),
        (
            TimestampNTZType(),
            {
                "2018-03-01 01:02:03.0": datetime(2018, 3, 1, 1, 2, 3),
                "2018-03-01 23:59:60": None,
            },
        ),
    ],
)
def test_parse_field_enforces_strict_formats(spark, data_type, values):
    rows = [(text,) for text in values]
    assert evaluate_expression(
        spark, parse_field("text", data_type), "text STRING", rows
    ) == list(values.values())


def test_shifting_cutoff_moves_all_windows_but_preserves_history_start():
    cutoff = Cutoff(date(2018, 4, 9), history_start=date(2018, 2, 1)).shifted(1)
    windows = [
        str(period)
        for period in (
            cutoff.history,
            cutoff.features,
            cutoff.candidates,
            cutoff.labels,
        )
    ]
    assert windows[:3] == [
        "2018-02-01_2018-04-16",
        "2018-03-08_2018-04-16",
        "2018-03-27_2018-04-16",
    ]
    assert windows[3] == "2018-04-16_2018-04-23"


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2018, 4, 9), date(2018, 4, 8))
