"""Dependency-graph jobs over the job specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise.jobs.common import tables
from partwise.operators import readiness as R
from partwise.plans import graph as G


def upstream_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table each job target depends on, with the shortest hop count."""
    (jobs,) = tables(spark, data_dir, "job_specs")
    return G.upstream_closure(jobs)


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target affected when a given source is late."""
    (jobs,) = tables(spark, data_dir, "job_specs")
    return G.downstream_impact(jobs)


def job_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run level of each job so it runs after the jobs producing its sources."""
    (jobs,) = tables(spark, data_dir, "job_specs")
    return G.job_dependency_levels(jobs)


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that depend on themselves through the job graph."""
    (jobs,) = tables(spark, data_dir, "job_specs")
    return G.dependency_cycles(jobs)


def gate_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readiness propagated through the graph: held jobs and the blocked job causing it."""
    jobs, listing = tables(spark, data_dir, "job_specs", "partition_listing")
    verdicts = R.readiness_verdict(jobs, R.readiness_checks(jobs, listing))
    return G.gate_cascade(jobs, verdicts)
