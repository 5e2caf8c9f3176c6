"""Model jobs: learn failure risk and load time from the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise.jobs.common import tables
from partwise.operators import models as M


def load_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability of every recorded partition attempt."""
    results, jobs = tables(spark, data_dir, "run_partition_results", "job_specs")
    return M.failure_model(M.attempt_features(results, jobs))


def partition_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted load seconds of every recorded partition attempt."""
    results, jobs = tables(spark, data_dir, "run_partition_results", "job_specs")
    return M.time_model(M.attempt_features(results, jobs))
