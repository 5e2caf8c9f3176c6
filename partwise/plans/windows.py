"""Load windows of many jobs at once.

A job's window is the list of target partitions one run loads. It comes from
the job spec in one of three modes:

* **auto** (no explicit bounds, or both equal to the ``190001`` sentinel): the
  partition of the run date moved back by ``lag`` steps, extended backwards by
  ``lookback`` steps when reprocessing is on (and the run date is the cut-off
  day, if one is set). Both ends are inclusive: lookback N gives N + 1 keys.
* **range** (both bounds set): every partition between ``start_key`` and
  ``end_key`` (``yyyyMMdd``, or ``yyyyMM`` meaning day 1), truncated to the
  job's grain. Lag and reprocessing are ignored; reversed bounds give nothing.
* **invalid**: exactly one bound set.

The step is a day for ``anomesdia`` and ``data`` keys, a month for ``anomes``
and a year for ``ano``. Everything is Column arithmetic over the jobs table,
so planning ten thousand jobs is one narrow Spark stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwise.functions.keys import DAY, MONTH, YEAR, shift_date, to_date_strict

# Sentinel the job parameters use for "bound not set".
UNSET_BOUND = "190001"

STYLE_UNITS = {"anomesdia": DAY, "data": DAY, "anomes": MONTH, "ano": YEAR}
STYLE_FORMATS = {"anomesdia": "yyyyMMdd", "data": "yyyy-MM-dd", "anomes": "yyyyMM", "ano": "yyyy"}


def _by_style(style: Column, table: dict[str, str], default: str) -> Column:
    expr = None
    for name, value in table.items():
        expr = F.when(style == name, F.lit(value)) if expr is None else expr.when(style == name, F.lit(value))
    return expr.otherwise(F.lit(default))


def style_unit(style: Column) -> Column:
    return _by_style(style, STYLE_UNITS, DAY)


def format_in_style(day: Column, style: Column) -> Column:
    expr = None
    for name, pattern in STYLE_FORMATS.items():
        branch = F.date_format(day, pattern)
        expr = F.when(style == name, branch) if expr is None else expr.when(style == name, branch)
    return expr.otherwise(F.date_format(day, "yyyy-MM-dd"))


def truncate_to_unit(day: Column, unit: Column) -> Column:
    return F.when(unit == MONTH, F.trunc(day, "MM")).when(unit == YEAR, F.trunc(day, "year")).otherwise(day)


def steps_between(start: Column, end: Column, unit: Column) -> Column:
    """Whole steps from ``start`` to ``end`` (both truncated to ``unit``)."""
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return (
        F.when(unit == MONTH, months)
        .when(unit == YEAR, F.year(end) - F.year(start))
        .otherwise(F.datediff(end, start))
    )


def parse_bound(bound: Column) -> Column:
    """``yyyyMMdd`` or ``yyyyMM`` (day 1) bound text as a date, else null."""
    return F.when(bound.rlike(r"^\d{8}\z"), to_date_strict(bound, "yyyyMMdd")).when(
        bound.rlike(r"^\d{6}\z"), to_date_strict(bound, "yyyyMM")
    )


def normalize_jobs(jobs: DataFrame) -> DataFrame:
    """Add the resolved window parameters of each job spec.

    Adds ``style`` (trimmed, lower case), ``unit``, ``lag0``, ``lookback0``,
    ``reprocess0`` (nulls mean 0 / false) and ``mode``.
    """
    style = F.lower(F.trim(F.col("key_style")))
    start, end = F.col("start_key"), F.col("end_key")
    # bounds are unset together, in the same way; one set bound alone, or two kinds of unset, make no window
    auto = (start.isNull() & end.isNull()) | ((start == UNSET_BOUND) & (end == UNSET_BOUND))
    given = (start != UNSET_BOUND) & (end != UNSET_BOUND)
    mode = F.when(auto, F.lit("auto")).when(given, F.lit("range")).otherwise(F.lit("invalid"))
    return (
        jobs.withColumn("style", style)
        .withColumn("unit", style_unit(F.col("style")))
        .withColumn("lag0", F.coalesce(F.col("lag"), F.lit(0)))
        .withColumn("lookback0", F.coalesce(F.col("lookback"), F.lit(0)))
        .withColumn("reprocess0", F.coalesce(F.col("reprocess"), F.lit(False)))
        .withColumn("mode", mode)
    )


def _auto_bounds(jobs: DataFrame) -> tuple[Column, Column]:
    """(end date, number of extra steps back) of an auto-mode job."""
    unit = F.col("unit")
    anchor = truncate_to_unit(F.col("as_of"), unit)
    end = shift_date(anchor, unit, F.col("lag0"))
    reprocess_today = F.col("reprocess0") & (
        F.col("cutoff_day").isNull() | (F.col("cutoff_day") == F.dayofmonth("as_of"))
    )
    extra = F.when(reprocess_today, F.greatest(F.col("lookback0"), F.lit(0))).otherwise(F.lit(0))
    return end, extra


def plan_windows(jobs: DataFrame) -> DataFrame:
    """One row per job and planned key, plus a null-key row for empty or invalid windows.

    Columns: every job column, the resolved parameters of :func:`normalize_jobs`,
    ``partition_date`` (first day of the key) and ``partition_key`` (text in the
    job's style).
    """
    jobs = normalize_jobs(jobs)
    unit = F.col("unit")
    auto_end, auto_extra = _auto_bounds(jobs)
    range_start = truncate_to_unit(parse_bound(F.col("start_key")), unit)
    range_end = truncate_to_unit(parse_bound(F.col("end_key")), unit)
    range_steps = steps_between(range_start, range_end, unit)

    count = (
        F.when(F.col("mode") == "auto", auto_extra)
        .when(F.col("mode") == "range", range_steps)
    )
    planned = (
        jobs.withColumn("_auto_end", auto_end)
        .withColumn("_range_start", range_start)
        .withColumn("_steps", count)
        .withColumn(
            "_offset",
            F.explode_outer(F.when(F.col("_steps") >= 0, F.sequence(F.lit(0), F.col("_steps")))),
        )
    )
    day = (
        F.when(F.col("mode") == "auto", shift_date(F.col("_auto_end"), unit, F.col("_offset")))
        .when(F.col("mode") == "range", shift_date(F.col("_range_start"), unit, -F.col("_offset")))
    )
    return (
        planned.withColumn("partition_date", F.when(F.col("_offset").isNotNull(), day))
        .withColumn("partition_key", format_in_style(F.col("partition_date"), F.col("style")))
        .drop("_auto_end", "_range_start", "_steps", "_offset")
    )


def job_window_plan(jobs: DataFrame) -> DataFrame:
    """Every job's window: ``job_id, key_style, mode, partition_key``."""
    return plan_windows(jobs).select(
        "job_id", F.col("style").alias("key_style"), "mode", "partition_key"
    )


def load_window(jobs: DataFrame) -> DataFrame:
    """Current partition of each auto-mode job: run date less lag."""
    jobs = normalize_jobs(jobs).where(F.col("mode") == "auto")
    end, _ = _auto_bounds(jobs)
    return jobs.select("job_id", format_in_style(end, F.col("style")).alias("partition_key"))


def reprocess_window(jobs: DataFrame) -> DataFrame:
    """Full window of each auto-mode job, lookback included."""
    return (
        plan_windows(jobs)
        .where((F.col("mode") == "auto") & F.col("partition_key").isNotNull())
        .select("job_id", "partition_key")
    )


def range_window(jobs: DataFrame) -> DataFrame:
    """Every partition between each range-mode job's bounds."""
    return (
        plan_windows(jobs)
        .where((F.col("mode") == "range") & F.col("partition_key").isNotNull())
        .select("job_id", "partition_key")
    )


def window_keys(
    spark,
    key_style: str,
    as_of=None,
    lag: int = 0,
    reprocess: bool = False,
    lookback: int = 0,
    cutoff_day: int | None = None,
    start_key: str | None = None,
    end_key: str | None = None,
) -> list[str]:
    """Window of one job as an ascending list of keys.

    The list is job metadata (one entry per target partition), small by
    construction, so it is returned to the caller for partition filters.
    """
    import datetime as _dt

    row = [
        (0, key_style, lag, reprocess, lookback, cutoff_day, start_key, end_key, as_of or _dt.date.today())
    ]
    jobs = spark.createDataFrame(
        row,
        "job_id bigint, key_style string, lag int, reprocess boolean, lookback int, "
        "cutoff_day int, start_key string, end_key string, as_of date",
    )
    rows = plan_windows(jobs).select("mode", "partition_key").collect()
    if any(r.mode == "invalid" for r in rows):
        raise ValueError("a window needs both explicit bounds or neither")
    return sorted(r.partition_key for r in rows if r.partition_key is not None)
