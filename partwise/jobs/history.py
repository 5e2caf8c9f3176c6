"""Run-history jobs over manifests, partition results, logs and job specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.jobs.common import tables, workspace
from partwise.operators import history as H
from partwise.operators.ddl import restore_tables
from partwise.plans.windows import job_window_plan
from partwise.session import scratch_path
from partwise.sources.logs import read_log_files

_TARGET = "lower(trim(parameters['db'] || '.' || parameters['table_name']))"
_DISTINCT_MANIFESTS = "(SELECT DISTINCT * FROM run_manifests)"


def run_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten manifests into an append-only run-history table, one row per run."""
    (manifests,) = tables(spark, data_dir, "run_manifests")
    path = workspace(spark, "run_history").path("runs")
    H.run_history(manifests).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# One flat row per distinct manifest.
RUN_HISTORY_INGEST_SQL = f"""
SELECT execution_id, job_id, {_TARGET} AS target_table,
       environment.start_at AS start_at, environment.end_at AS end_at,
       metrics.total_duration_sec AS duration_sec,
       CASE WHEN lineage.upstream_sources IS NULL THEN NULL ELSE len(lineage.upstream_sources) END AS n_sources,
       artifacts.original_ddl IS NOT NULL AS has_ddl
FROM {_DISTINCT_MANIFESTS}
"""


def run_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log events tagged with run key and target, stored partitioned by event day."""
    (logs,) = tables(spark, data_dir, "run_logs")
    path = workspace(spark, "run_logs").path("events")
    events = H.log_events(logs).withColumn("event_day", F.date_format("timestamp", "yyyyMMdd"))
    events.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(path)
    return spark.read.parquet(path).select("run_key", "target_table", "timestamp", "level", "module", "message")


RUN_LOG_INGEST_SQL = """
SELECT regexp_extract(string_split(log_file, '/')[-1], 'log_(.*)\\.json', 1) AS run_key,
       string_split(log_file, '/')[1] || '.' || string_split(log_file, '/')[2] AS target_table,
       timestamp, level, module, message
FROM (SELECT DISTINCT * FROM run_logs)
"""


def ingest_log_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the raw JSON logs below ``folder`` into an event table and a table of broken files; returns both."""
    ws = workspace(spark, "run_log_files")
    stored = []
    for name, rows in zip(("events", "broken_files"), read_log_files(spark, folder)):
        rows.write.parquet(ws.path(name))
        stored.append(spark.read.schema(rows.schema).parquet(ws.path(name)))
    return stored[0], stored[1]


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: partitions attempted, succeeded and failed, seconds, errors, status."""
    (results,) = tables(spark, data_dir, "run_partition_results")
    return H.run_summary(results)


_RUN_SUMMARY = """
SELECT execution_id, job_id,
       count(DISTINCT partition) AS n_partitions,
       count(*) FILTER (WHERE partition IS NOT NULL AND status = 'Success') AS n_success,
       count(*) FILTER (WHERE partition IS NOT NULL AND status = 'Failed') AS n_failed,
       round(sum(elapsed_sec), 2) AS seconds,
       count(error_message) AS n_errors,
       CASE WHEN count(error_message) = 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM (SELECT DISTINCT * FROM run_partition_results)
GROUP BY execution_id, job_id
"""
RUN_SUMMARY_SQL = _RUN_SUMMARY


def latest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest run manifest of each target table."""
    (manifests,) = tables(spark, data_dir, "run_manifests")
    return H.latest_manifest(manifests)


_LATEST = f"""
SELECT * FROM (
  SELECT *, {_TARGET} AS target_table,
         row_number() OVER (PARTITION BY {_TARGET}
                            ORDER BY environment.start_at DESC, execution_id DESC, job_id DESC NULLS LAST) AS rn
  FROM {_DISTINCT_MANIFESTS}
) WHERE rn = 1
"""

LATEST_MANIFEST_SQL = f"""
SELECT target_table, execution_id, job_id, environment.start_at AS start_at,
       CASE WHEN lineage.upstream_sources IS NULL THEN NULL ELSE len(lineage.upstream_sources) END AS n_sources
FROM ({_LATEST})
"""


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-to-source edges recorded in each table's newest manifest."""
    (manifests,) = tables(spark, data_dir, "run_manifests")
    return H.lineage_edges(manifests)


LINEAGE_EDGES_SQL = f"""
SELECT DISTINCT target_table,
       lower(s.database || '.' || s."table") AS source_table,
       s.partition_name AS partition_name,
       array_to_string(list_transform(map_entries(s.partition_value), lambda e: e.key || '=' || e.value), '/') AS partition_value,
       s.defasagem AS defasagem
FROM (SELECT target_table, unnest(lineage.upstream_sources) AS s FROM ({_LATEST}))
"""


def log_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run log: events by severity and time between first and last event."""
    (logs,) = tables(spark, data_dir, "run_logs")
    return H.log_analytics(logs)


LOG_ANALYTICS_SQL = """
SELECT log_file, count(*) AS n_events,
       count(*) FILTER (WHERE level IN ('ERROR', 'CRITICAL')) AS n_errors,
       count(*) FILTER (WHERE level = 'WARNING') AS n_warnings,
       min(timestamp) AS first_at, max(timestamp) AS last_at,
       CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) AS span_sec
FROM (SELECT DISTINCT * FROM run_logs)
GROUP BY log_file
"""


def recurring_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures grouped by error code across all runs."""
    (results,) = tables(spark, data_dir, "run_partition_results")
    return H.recurring_errors(results)


RECURRING_ERRORS_SQL = """
SELECT coalesce(list_filter(regexp_extract_all(error_message, '([A-Z_]{3,}):', 1), lambda x: x <> 'FAILED')[1], 'OTHER') AS error_code,
       count(*) AS n_rows, count(DISTINCT execution_id) AS n_runs, count(DISTINCT job_id) AS n_jobs,
       min(execution_id) AS first_run, max(execution_id) AS last_run
FROM (SELECT DISTINCT * FROM run_partition_results)
WHERE error_message IS NOT NULL
GROUP BY 1
"""


def catalog_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create lost target tables from their newest recorded DDL and list their columns."""
    (manifests,) = tables(spark, data_dir, "run_manifests")
    columns, unread = restore_tables(spark, manifests)
    unread.write.parquet(scratch_path(spark, "unread_ddl"))
    return columns


def partition_attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and partition: attempts, failures and the latest attempt's outcome."""
    (results,) = tables(spark, data_dir, "run_partition_results")
    return H.partition_attempts(results).drop("last_error")


_ATTEMPTS = """
WITH r AS (SELECT DISTINCT * FROM run_partition_results WHERE partition IS NOT NULL),
agg AS (
  SELECT job_id, partition, count(*) AS n_attempts,
         count(*) FILTER (WHERE status = 'Failed') AS n_failed,
         max(execution_id) AS last_execution_id
  FROM r GROUP BY job_id, partition
)
SELECT agg.*,
  CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.job_id = agg.job_id AND r.partition = agg.partition
                    AND r.execution_id = agg.last_execution_id AND r.status = 'Failed')
       THEN 'Failed' ELSE 'Success' END AS last_status,
  (SELECT min(error_message) FROM r WHERE r.job_id = agg.job_id AND r.partition = agg.partition
     AND r.execution_id = agg.last_execution_id AND r.status = 'Failed') AS last_error
FROM agg
"""
PARTITION_ATTEMPT_HISTORY_SQL = f"""
SELECT job_id, partition, n_attempts, n_failed, last_execution_id, last_status FROM ({_ATTEMPTS})
"""


def failed_partition_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions whose latest attempt failed, with the job's target table."""
    results, jobs = tables(spark, data_dir, "run_partition_results", "job_specs")
    return H.failed_partition_retry_plan(results, jobs)


FAILED_PARTITION_RETRY_PLAN_SQL = f"""
SELECT a.job_id, lower(trim(j.target_table)) AS target_table, a.partition, a.last_execution_id,
       a.last_error AS error_message
FROM ({_ATTEMPTS}) a JOIN job_specs j ON j.job_id = a.job_id
WHERE a.last_status = 'Failed'
"""


def owner_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owning team: jobs, attempts and the share that failed."""
    results, jobs = tables(spark, data_dir, "run_partition_results", "job_specs")
    return H.owner_reliability(results, jobs)


OWNER_RELIABILITY_SQL = """
SELECT trim(j.owner) AS owner, count(DISTINCT r.job_id) AS n_jobs, count(*) AS n_attempts,
       count(*) FILTER (WHERE r.status = 'Failed') AS n_failed,
       count(*) FILTER (WHERE r.status = 'Failed') / count(*) AS failed_share
FROM (SELECT DISTINCT * FROM run_partition_results WHERE partition IS NOT NULL) r
JOIN job_specs j ON j.job_id = r.job_id
GROUP BY 1
"""


def missing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned window partitions that no run ever loaded successfully."""
    jobs, results = tables(spark, data_dir, "job_specs", "run_partition_results")
    return H.missing_loads(job_window_plan(jobs), results)


def slowest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten slowest runs of each target table."""
    (manifests,) = tables(spark, data_dir, "run_manifests")
    return H.slowest_runs(manifests)


SLOWEST_RUNS_SQL = f"""
SELECT * FROM (
  SELECT {_TARGET} AS target_table,
         CAST(row_number() OVER (PARTITION BY {_TARGET}
              ORDER BY metrics.total_duration_sec DESC, execution_id ASC, job_id ASC NULLS FIRST) AS INTEGER) AS rank,
         execution_id, job_id, metrics.total_duration_sec AS duration_sec
  FROM {_DISTINCT_MANIFESTS}
  WHERE metrics.total_duration_sec IS NOT NULL
) WHERE rank <= 10
"""


def ddl_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose recorded DDL differs from the previous run of the same target."""
    (manifests,) = tables(spark, data_dir, "run_manifests")
    return H.ddl_changes(manifests)


DDL_CHANGE_HISTORY_SQL = f"""
SELECT target_table, execution_id, previous_execution_id FROM (
  SELECT {_TARGET} AS target_table, execution_id, artifacts.original_ddl AS ddl,
         lag(artifacts.original_ddl) OVER w AS prev_ddl,
         lag(execution_id) OVER w AS previous_execution_id
  FROM {_DISTINCT_MANIFESTS}
  WHERE artifacts.original_ddl IS NOT NULL
  WINDOW w AS (PARTITION BY {_TARGET} ORDER BY environment.start_at, execution_id, job_id NULLS FIRST)
) WHERE prev_ddl IS NOT NULL AND prev_ddl <> ddl
"""


def manifest_metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose manifest counters disagree with their partition results."""
    manifests, results = tables(spark, data_dir, "run_manifests", "run_partition_results")
    return H.metrics_reconciliation(manifests, results)


MANIFEST_METRICS_RECONCILIATION_SQL = f"""
SELECT m.execution_id, m.job_id,
       m.metrics.partitions_processed AS recorded_processed,
       m.metrics.success_count AS recorded_success,
       m.metrics.failed_count AS recorded_failed,
       s.n_partitions AS derived_processed, s.n_success AS derived_success, s.n_failed AS derived_failed
FROM {_DISTINCT_MANIFESTS} m
JOIN ({_RUN_SUMMARY}) s ON s.execution_id = m.execution_id AND s.job_id = m.job_id
WHERE m.job_id IS NOT NULL
  AND (m.metrics.partitions_processed IS DISTINCT FROM s.n_partitions
    OR m.metrics.success_count IS DISTINCT FROM s.n_success
    OR m.metrics.failed_count IS DISTINCT FROM s.n_failed)
"""
