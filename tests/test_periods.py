"""Tests for UTC periods and ISO 8601 conversion with a non-UTC session time zone."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.functions import periods
from tests.comparing import assert_rows, collect_rows


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_period_start_at_year_boundary(spark):
    df = create_small_df(spark, [(utc(2026, 1, 1, 0, 59, 59),)], "at timestamp")
    start_cols = [
        periods.period_start(F.col("at"), grain).alias(grain)
        for grain in periods.GRAINS
    ]
    new_year = utc(2026, 1, 1)
    assert collect_rows(df.select(*start_cols)) == [
        (new_year, new_year, utc(2025, 12, 29), new_year)
    ]


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        periods.period_start(F.col("at"), "fortnight")


def test_format_iso_matches_python_isoformat(spark):
    timestamps = [
        utc(2026, 1, 5, 9, 3, 7, 250000),
        utc(2026, 1, 5),
        utc(2026, 3, 8, 2, 30),
        utc(1969, 12, 31, 23, 59, 59, 1),
    ]
    df = create_small_df(spark, [(ts,) for ts in [*timestamps, None]], "at timestamp")
    expected = [(ts.replace(tzinfo=None).isoformat(),) for ts in timestamps]
    assert_rows(df.select(periods.format_iso(F.col("at"))), [*expected, (None,)])


def test_parse_iso_accepts_only_iso_8601(spark):
    cases = {
        "2026-01-05T09:03:07.25Z": utc(2026, 1, 5, 9, 3, 7, 250000),
        "2026-01-05T09:03:07-05:00": utc(2026, 1, 5, 14, 3, 7),
        "2026-01-05T09:03:07": utc(2026, 1, 5, 9, 3, 7),
        "2026-01-05": utc(2026, 1, 5),
        **dict.fromkeys(["2026-02-30T00:00:00Z", "2026", "12:30", "now", "", None]),
    }
    df = create_small_df(spark, [(text,) for text in cases], "text string")
    assert_rows(df.select("text", periods.parse_iso(F.col("text"))), cases.items())
