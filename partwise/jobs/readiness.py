"""Readiness jobs over the job specs and the catalog listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.jobs.common import tables, workspace
from partwise.jobs.ingest import ingested_table
from partwise.operators import readiness as R
from partwise.operators.ingest import RULES
from partwise.operators.preflight import preflight
from partwise.operators.sqlsources import source_snapshot, sql_sources
from partwise.session import shared_dir
from partwise.sources.catalog import catalog_partitions, partition_columns


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered partition as one row per key part."""
    (listing,) = tables(spark, data_dir, "partition_listing")
    return R.partition_inventory(listing)


def latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest registered partition of each table."""
    (listing,) = tables(spark, data_dir, "partition_listing")
    return R.latest_partition(listing)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key names and newest registered partition of every declared job source."""
    jobs, listing = tables(spark, data_dir, "job_specs", "partition_listing")
    return R.source_freshness(jobs, listing)


def stale_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days each job source's newest partition lags the job's run date."""
    jobs, listing = tables(spark, data_dir, "job_specs", "partition_listing")
    return R.stale_sources(jobs, listing)


def readiness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected source partition per target key and source, and whether it is listed."""
    jobs, listing = tables(spark, data_dir, "job_specs", "partition_listing")
    return R.readiness_checks(jobs, listing)


def readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per job; every check and verdict is appended to an audit table first."""
    jobs, listing = tables(spark, data_dir, "job_specs", "partition_listing")
    return R.audited_verdicts(jobs, listing, audit_folder(spark))[1]


def audit_folder(spark: SparkSession) -> str:
    """The lasting audit of all gates on this storage."""
    return f"{shared_dir(spark)}/partwise/readiness_audit"


def late_source_reload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions to load again, as some of their sources arrived after they were loaded."""
    return R.late_source_reloads(*tables(spark, data_dir, "run_partition_results", "job_specs", "partition_listing"))


def partition_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions missing between each table's first and last registered partition."""
    (listing,) = tables(spark, data_dir, "partition_listing")
    return R.partition_gap_report(listing)


def sql_source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that each job's SQL reads, declared or not, with their keys and newest partition in the catalog.

    The raw feeds are ingested first and stand in the catalog as ``raw_db``. What
    cannot be reported in a row is kept in a table of problems: sources that the
    catalog lacks, and jobs whose SQL cannot be parsed.
    """
    (jobs,) = tables(spark, data_dir, "job_specs")
    catalog = {f"raw_db.{name}": ingested_table(spark, data_dir, name) for name in RULES}
    keys = spark.createDataFrame(
        [(name, "/".join(k for k, _ in partition_columns(spark, table))) for name, table in catalog.items()], "source_table string, partition_keys string")
    found, faulty = sql_sources(jobs)
    absent = found.join(keys, "source_table", "left_anti").select("job_id", "source_table", F.lit("not in the catalog").alias("problem"))
    problems = absent.unionAll(faulty.select("job_id", F.lit(None).cast("string"), "error"))
    problems.write.parquet(workspace(spark, "sql_sources").path("problems"))
    return source_snapshot(jobs, found, catalog_partitions(spark, catalog), keys)


def job_sql_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong with each job's SQL, found without loading anything.

    Error messages are kept in a table of problems beside the result.
    """
    (jobs,) = tables(spark, data_dir, "load_jobs")
    checked = preflight(jobs, {f"raw_db.{name}": tables(spark, data_dir, name)[0].schema for name in RULES})
    checked.where("problem is not null").write.parquet(workspace(spark, "preflight").path("problems"))
    return checked.select("job_id", "problem")


# One row per distinct table, spec and key part, in plain SQL.
PARTITION_INVENTORY_SQL = """
WITH l AS (
  SELECT DISTINCT lower(trim(table_name)) AS table_name, partition_spec, key_types FROM partition_listing
),
p AS (
  SELECT table_name, partition_spec, key_types,
         unnest(string_split(partition_spec, '/')) AS part,
         unnest(range(1, len(string_split(partition_spec, '/')) + 1)) AS position
  FROM l
)
SELECT table_name, partition_spec, CAST(position AS INTEGER) AS position,
       min(split_part(part, '=', 1)) AS key_name,
       min(CASE WHEN strpos(part, '=') > 0
                THEN nullif(substr(part, strpos(part, '=') + 1), '__HIVE_DEFAULT_PARTITION__') END) AS key_value,
       min(key_types[position]) AS key_type
FROM p GROUP BY table_name, partition_spec, position
"""
