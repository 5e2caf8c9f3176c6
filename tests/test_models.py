"""Models learn a planted pattern and score every attempt (made-up run history)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from partwise.operators import models as M

JOBS = (
    "job_id bigint, key_style string, lag int, lookback int, reprocess boolean, start_key string, "
    "placement string, sources array<struct<source_table: string, key_names: array<string>, lag: int>>"
)
RESULTS = (
    "execution_id string, job_id bigint, partition string, mode string, status string, "
    "elapsed_sec double, query_id string, error_step string, error_message string"
)


def _history(spark):
    jobs = spark.createDataFrame(
        [(j, "anomesdia", j % 4, 0, False, None, "by_value", [("raw.t", ["anomesdia"], 0)] * (1 + j % 3)) for j in range(20)],
        JOBS,
    )
    rows = []
    day0 = dt.date(2024, 1, 1)
    for j in range(20):
        for i in range(60):
            part = (day0 + dt.timedelta(days=i)).strftime("%Y%m%d")
            failed = j % 4 == 3
            rows.append((f"exec_{part}_060000", j, part, "incremental", "Failed" if failed else "Success", 2.0 + 3.0 * (j % 3), None, None, None))
    return spark.createDataFrame(rows, RESULTS), jobs


def test_failure_model_separates_planted_failures(spark):
    results, jobs = _history(spark)
    scored = M.failure_model(M.attempt_features(results, jobs))
    assert scored.count() == results.count()
    held = scored.where("held_out").groupBy("failed").agg(F.avg("p_fail").alias("p")).collect()
    p = {r.failed: r.p for r in held}
    assert p[True] > 0.8 and p[False] < 0.2


def test_time_model_beats_the_mean(spark):
    results, jobs = _history(spark)
    scored = M.time_model(M.attempt_features(results, jobs))
    assert scored.count() == results.count()
    held = scored.where("held_out")
    mean = results.agg(F.avg("elapsed_sec")).first()[0]
    err = held.agg(
        F.avg((F.col("elapsed_sec") - F.col("predicted_sec")) ** 2).alias("model"),
        F.avg((F.col("elapsed_sec") - F.lit(mean)) ** 2).alias("base"),
    ).first()
    assert err.model < 0.1 * err.base


def test_features_know_only_earlier_days(spark):
    results, jobs = _history(spark)
    last = F.col("execution_id").startswith("exec_20240229")
    changed = results.withColumns({"status": F.when(last, "Failed").otherwise(F.col("status")), "elapsed_sec": F.when(last, 9999.0).otherwise(F.col("elapsed_sec"))})
    columns = ("execution_id", "job_id", "held_out", "job_fail_rate", "job_mean_sec")
    one, other = (sorted(map(str, M.with_job_history(M.attempt_features(r, jobs)).select(*columns).collect())) for r in (results, changed))
    assert one == other
    held = M.attempt_features(results, jobs).groupBy("held_out").agg(F.min("run_day").alias("first"), F.max("run_day").alias("last")).collect()
    ends = {r.held_out: r for r in held}
    assert ends[False].last < ends[True].first


def test_attempts_without_a_time_are_scored(spark):
    results, jobs = _history(spark)
    odd = results.limit(40).withColumn("execution_id", F.lit("by hand"))
    assert M.failure_model(M.attempt_features(results.union(odd), jobs)).where("p_fail is not null").count() == results.count() + odd.count()
