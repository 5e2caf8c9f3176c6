"""Loads that are stopped, fail or run again with corrected sources."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from partwise.operators import loads as L
from partwise.operators.journal import content_versions, journaled_load
from partwise.operators.runs import JobSpec, run_load
from partwise.session import unique_table_name

KEYS = [f"2024010{i}" for i in range(1, 8)]


@pytest.fixture
def job(spark, tmp_path):
    """A target, its journal, and a load that notes which keys it was asked for."""
    target = L.Target(unique_table_name("journaled"), str(tmp_path / "table"), ("k",))
    asked = []

    def run(rows, versions=None, keys=KEYS, broken=()):
        def transform(some):
            asked.append(list(some))
            if set(some) & set(broken):
                raise ValueError("no source")
            return rows

        found = journaled_load(spark, target, keys, transform, str(tmp_path / "journal"), versions or dict.fromkeys(keys, "v1"), batch=3)
        return {r.partition: (r.mode, r.status, r.rows_written) for r in found.collect()}

    run.target, run.asked = target, asked
    return run


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([(i, None if i % 2 else "x", KEYS[i % 6]) for i in range(20)], "n int, t string, k string").repartition(3)


def test_a_failure_repeats_its_batch_only(job, rows):
    first = job(rows, broken=[KEYS[4]])
    assert {k for k, r in first.items() if r[1] == "Failed"} == {KEYS[4]}
    assert job.asked[:2] == [KEYS[:3], KEYS[3:6]] and [KEYS[0]] not in job.asked and [KEYS[3]] in job.asked
    job.asked.clear()
    again = job(rows)
    # a restart loads what is missing, and the rest keeps its counts
    assert job.asked == [[KEYS[4]]]
    assert {k: n for k, (_, _, n) in again.items()} == {k: sum(KEYS[i % 6] == k for i in range(20)) for k in KEYS}
    assert all(mode == "skipped" for k, (mode, _, _) in again.items() if k != KEYS[4])


def test_a_stopped_load_goes_on(job, rows, monkeypatch):
    def stop(some):
        if KEYS[3] in some:
            raise KeyboardInterrupt
        return rows

    with pytest.raises(KeyboardInterrupt):
        journaled_load(rows.sparkSession, job.target, KEYS, stop, job.target.location.replace("table", "journal"), dict.fromkeys(KEYS, "v1"), batch=3)
    job(rows)
    assert job.asked == [KEYS[3:6], KEYS[6:]]


def test_only_changed_sources_are_loaded_again(spark, job, rows):
    versions = lambda df: content_versions([(df, F.col("k")), (df.select("n", F.col("k").alias("j")), F.col("j"))], KEYS)
    before = versions(rows)
    assert versions(rows.orderBy("n").coalesce(1)) == before and before[KEYS[6]] == ""
    job(rows, before)
    files = lambda: {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(job.target.location) for f in names if KEYS[1] not in d and f.endswith(".parquet")}
    kept = files()
    more = rows.unionAll(rows.where(F.col("n") == 1))  # a repeated row counts as a change
    assert {k for k, r in job(more, versions(more)).items() if r[0] != "skipped"} == {KEYS[1]}
    assert files() == kept
    swapped = more.withColumn("t", F.when(F.col("n") == 2, None).when(F.col("n") == 8, "x").otherwise(F.col("t")))
    assert {k for k, r in job(swapped, versions(swapped)).items() if r[0] != "skipped"} == {KEYS[2]}


def test_a_lost_table_is_loaded_whole(spark, job, rows, tmp_path):
    job(rows)
    elsewhere = L.Target(unique_table_name("other"), str(tmp_path / "other"), ("k",))
    found = journaled_load(spark, elsewhere, KEYS, lambda ks: rows, str(tmp_path / "journal"), dict.fromkeys(KEYS, "v1"))
    assert {r.mode for r in found.collect()} == {"first_load"}


def test_a_backfill_goes_on_from_its_journal(spark, rows, tmp_path):
    target = L.Target(unique_table_name("backfill"), str(tmp_path / "table"), ("anomesdia",))
    orders, asked, broken = rows.withColumnRenamed("k", "anomesdia"), [], {KEYS[2]}

    def copy(some):
        asked.append(list(some))
        if broken & set(some):
            raise ValueError("no source")
        return orders

    def run(end_key):
        spec = JobSpec("backfill", target, "anomesdia", dt.date(2024, 2, 1), start_key=KEYS[0], end_key=end_key)
        asked.clear()
        return {r.partition: r.status for r in run_load(spark, spec, copy, journal=str(tmp_path / "journal")).results.collect()}

    assert run(KEYS[-1]) == dict.fromkeys(KEYS, "Success") | {KEYS[2]: "Failed"}
    broken.clear()
    assert run(KEYS[-1]) == dict.fromkeys(KEYS, "Success") and asked == [[KEYS[2]]]
    # another range is another backfill
    assert run(KEYS[1]) == dict.fromkeys(KEYS[:2], "Success") and asked == [KEYS[:2]]
