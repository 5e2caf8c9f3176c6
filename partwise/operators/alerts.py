"""Open problems of every job's partitions in one feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.operators.history import failed_partition_retry_plan, missing_loads
from partwise.operators.readiness import late_source_reloads, normalize_name, readiness_checks
from partwise.plans.windows import job_window_plan

#: Problems of a partition, the most urgent first.
FAILED, BLOCKED, MISSING, EARLY = PROBLEMS = ("FAILED", "BLOCKED", "MISSING", "EARLY")


def partition_alerts(jobs: DataFrame, listing: DataFrame, results: DataFrame) -> DataFrame:
    """One row per job and partition with an open problem, with the job's owner and table.

    ``FAILED``: the latest attempt failed. ``BLOCKED``: the partition is due and not
    loaded, and a source partition it needs is not registered. ``MISSING``: it is due
    and not loaded. ``EARLY``: it was loaded before one of its sources arrived. A
    partition with several problems has the first of these.
    """
    missing = missing_loads(job_window_plan(jobs), results).select("job_id", F.col("partition_key").alias("partition"))
    waiting = readiness_checks(jobs, listing).where("not exists").select("job_id", F.col("target_partition").alias("partition"))
    found = {
        FAILED: failed_partition_retry_plan(results, jobs),
        BLOCKED: missing.join(waiting, ["job_id", "partition"], "left_semi"),
        MISSING: missing,
        EARLY: late_source_reloads(results, jobs, listing),
    }
    ranked = [rows.select("job_id", "partition", F.lit(PROBLEMS.index(problem)).alias("rank")) for problem, rows in found.items()]
    worst = reduce(DataFrame.union, ranked).groupBy("job_id", "partition").agg(F.min("rank").alias("rank"))
    names = F.array(*map(F.lit, PROBLEMS))
    owners = jobs.select("job_id", F.trim("owner").alias("owner"), normalize_name("target_table").alias("target_table"))
    return worst.join(owners, "job_id").select("owner", "job_id", "target_table", "partition", F.get(names, F.col("rank")).alias("problem"))
