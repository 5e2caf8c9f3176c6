"""Load windows of single jobs and of a jobs table."""

from __future__ import annotations

import datetime as dt

import pytest

from partwise.plans.windows import job_window_plan, window_keys


@pytest.mark.parametrize(
    "kwargs,want",
    [
        (dict(key_style="anomesdia", as_of=dt.date(2026, 3, 1), reprocess=True, lookback=5),
         ["20260224", "20260225", "20260226", "20260227", "20260228", "20260301"]),
        (dict(key_style="anomesdia", as_of=dt.date(2024, 3, 1), lag=1), ["20240229"]),
        (dict(key_style="anomesdia", as_of=dt.date(2024, 3, 15), lookback=5), ["20240315"]),
        (dict(key_style="anomes", as_of=dt.date(2024, 3, 15), lag=1, reprocess=True, lookback=2),
         ["202312", "202401", "202402"]),
        (dict(key_style="data", as_of=dt.date(2024, 3, 15), reprocess=True, lookback=2, cutoff_day=10), ["2024-03-15"]),
        (dict(key_style="data", as_of=dt.date(2024, 3, 15), lag=1, reprocess=True, lookback=2, cutoff_day=15),
         ["2024-03-12", "2024-03-13", "2024-03-14"]),
        (dict(key_style="anomesdia", start_key="20240302", end_key="20240301"), []),
        (dict(key_style="anomes", start_key="20240115", end_key="202403"), ["202401", "202402", "202403"]),
        (dict(key_style="ano", as_of=dt.date(2024, 3, 15), reprocess=True, lookback=3), ["2021", "2022", "2023", "2024"]),
    ],
)
def test_window_vectors(spark, kwargs, want):
    assert window_keys(spark, **kwargs) == want


def test_month_range_spans_two_months(spark):
    keys = window_keys(spark, "anomesdia", start_key="202401", end_key="202402")
    assert len(keys) == 32 and keys[0] == "20240101" and keys[-1] == "20240201"


def test_one_bound_is_invalid(spark):
    with pytest.raises(ValueError):
        window_keys(spark, "anomesdia", start_key="20240101")


def test_plan_flags_empty_and_invalid(spark):
    jobs = spark.createDataFrame(
        [
            (1, " ANOMESDIA ", None, None, None, None, "20240105", "20240103", dt.date(2024, 1, 9)),
            (2, "anomesdia", None, None, None, None, "20240105", None, dt.date(2024, 1, 9)),
            (3, "anomesdia", None, None, None, None, "190001", "190001", dt.date(2024, 1, 9)),
            (4, "anomes", 1, True, 1, None, None, None, dt.date(2024, 3, 31)),
        ],
        "job_id bigint, key_style string, lag int, reprocess boolean, lookback int, cutoff_day int, "
        "start_key string, end_key string, as_of date",
    )
    rows = {(r.job_id, r.mode, r.partition_key) for r in job_window_plan(jobs).collect()}
    assert rows == {
        (1, "range", None),
        (2, "invalid", None),
        (3, "auto", "20240109"),
        (4, "auto", "202401"),
        (4, "auto", "202402"),
    }
