"""Window jobs: plan the load window of every job spec at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise.jobs.common import tables
from partwise.plans import windows as W


def load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current partition of each automatically scheduled job."""
    (jobs,) = tables(spark, data_dir, "job_specs")
    return W.load_window(jobs)


def reprocess_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full automatic window of each job, lookback included."""
    (jobs,) = tables(spark, data_dir, "job_specs")
    return W.reprocess_window(jobs)


def range_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partition between each explicit-range job's bounds."""
    (jobs,) = tables(spark, data_dir, "job_specs")
    return W.range_window(jobs)


def job_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job's window with its mode; null-key rows flag empty or invalid windows."""
    (jobs,) = tables(spark, data_dir, "job_specs")
    return W.job_window_plan(jobs)


# The current partition of each auto-mode job in plain SQL.
LOAD_WINDOW_SQL = """
SELECT job_id,
  CASE lower(trim(key_style))
    WHEN 'anomesdia' THEN strftime(as_of - to_days(coalesce(lag, 0)), '%Y%m%d')
    WHEN 'data' THEN strftime(as_of - to_days(coalesce(lag, 0)), '%Y-%m-%d')
    WHEN 'anomes' THEN strftime(date_trunc('month', as_of) - to_months(coalesce(lag, 0)), '%Y%m')
    WHEN 'ano' THEN strftime(date_trunc('year', as_of) - to_years(coalesce(lag, 0)), '%Y')
  END AS partition_key
FROM job_specs
WHERE (start_key IS NULL AND end_key IS NULL) OR (start_key = '190001' AND end_key = '190001')
"""


# Every key of each auto-mode job's window, lookback included, in plain SQL.
REPROCESS_WINDOW_SQL = """
WITH j AS (
  SELECT job_id, lower(trim(key_style)) AS s, coalesce(lag, 0) AS lg, coalesce(lookback, 0) AS lb,
         coalesce(reprocess, false) AS rp, cutoff_day, as_of
  FROM job_specs
  WHERE (start_key IS NULL AND end_key IS NULL) OR (start_key = '190001' AND end_key = '190001')
),
e AS (
  SELECT job_id, s,
         CASE WHEN rp AND (cutoff_day IS NULL OR cutoff_day = day(as_of)) THEN greatest(lb, 0) ELSE 0 END AS n,
         CASE s WHEN 'anomes' THEN date_trunc('month', as_of) - to_months(lg)
                WHEN 'ano' THEN date_trunc('year', as_of) - to_years(lg)
                ELSE as_of - to_days(lg) END AS end_d
  FROM j
),
k AS (
  SELECT job_id, s,
         CASE s WHEN 'anomes' THEN end_d - to_months(i) WHEN 'ano' THEN end_d - to_years(i)
                ELSE end_d - to_days(i) END AS d
  FROM (SELECT job_id, s, end_d, unnest(range(0, n + 1)) AS i FROM e)
)
SELECT job_id,
  CASE s WHEN 'anomesdia' THEN strftime(d, '%Y%m%d') WHEN 'data' THEN strftime(d, '%Y-%m-%d')
         WHEN 'anomes' THEN strftime(d, '%Y%m') WHEN 'ano' THEN strftime(d, '%Y') END AS partition_key
FROM k
"""


# Every key between each explicit-range job's bounds, in plain SQL.
RANGE_WINDOW_SQL = """
WITH j AS (
  SELECT job_id, lower(trim(key_style)) AS s,
    CASE WHEN regexp_full_match(start_key, '\\d{8}') THEN try_strptime(start_key, '%Y%m%d')
         WHEN regexp_full_match(start_key, '\\d{6}') THEN try_strptime(start_key, '%Y%m') END AS a,
    CASE WHEN regexp_full_match(end_key, '\\d{8}') THEN try_strptime(end_key, '%Y%m%d')
         WHEN regexp_full_match(end_key, '\\d{6}') THEN try_strptime(end_key, '%Y%m') END AS b
  FROM job_specs
  WHERE start_key IS NOT NULL AND end_key IS NOT NULL AND start_key <> '190001' AND end_key <> '190001'
),
t AS (
  SELECT job_id, s,
    CASE s WHEN 'anomes' THEN date_trunc('month', a) WHEN 'ano' THEN date_trunc('year', a) ELSE a END AS a,
    CASE s WHEN 'anomes' THEN date_trunc('month', b) WHEN 'ano' THEN date_trunc('year', b) ELSE b END AS b
  FROM j WHERE a IS NOT NULL AND b IS NOT NULL
),
k AS (
  SELECT job_id, s,
    unnest(generate_series(a, b, CASE s WHEN 'anomes' THEN INTERVAL 1 MONTH
                                        WHEN 'ano' THEN INTERVAL 1 YEAR ELSE INTERVAL 1 DAY END)) AS d
  FROM t WHERE a <= b
)
SELECT job_id,
  CASE s WHEN 'anomesdia' THEN strftime(d, '%Y%m%d') WHEN 'data' THEN strftime(d, '%Y-%m-%d')
         WHEN 'anomes' THEN strftime(d, '%Y%m') WHEN 'ano' THEN strftime(d, '%Y') END AS partition_key
FROM k
"""
