"""Run history as tables: manifests, per-partition results and run logs.

Each run of the framework leaves a manifest (parameters, artefacts, metrics,
lineage), one result row per partition it attempted, and log events. These
functions query them across all jobs and runs. Exact repeated rows (a record
delivered twice) always count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

ERROR_LEVELS = ("ERROR", "CRITICAL")


def _comparable(value: Column, kind: DataType) -> Column:
    """``value`` with every map in it as sorted entries, since maps cannot be compared."""
    if "map<" not in kind.simpleString():
        return value
    if isinstance(kind, MapType):
        return F.array_sort(F.map_entries(value))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _comparable(x, kind.elementType))
    return F.when(value.isNotNull(), F.struct(*(_comparable(value[f.name], f.dataType).alias(f.name) for f in kind.fields)))


def distinct_records(df: DataFrame) -> DataFrame:
    """Drop exact repeats, also for rows with maps; null and the text "null" are different."""
    keys = {f"_{f.name}": _comparable(F.col(f.name), f.dataType) for f in df.schema.fields if "map<" in f.dataType.simpleString()}
    plain = [c for c in df.columns if f"_{c}" not in keys]
    return df.withColumns(keys).dropDuplicates([*plain, *keys]).drop(*keys)


def manifest_target(manifests: DataFrame) -> Column:
    """Target of a manifest: parameters ``db`` and ``table_name``, trimmed, lower case."""
    return F.lower(F.trim(F.concat(F.col("parameters")["db"], F.lit("."), F.col("parameters")["table_name"])))


def run_history(manifests: DataFrame) -> DataFrame:
    """One flat row per run."""
    return distinct_records(manifests).select(
        "execution_id",
        "job_id",
        manifest_target(manifests).alias("target_table"),
        F.col("environment.start_at").alias("start_at"),
        F.col("environment.end_at").alias("end_at"),
        F.col("metrics.total_duration_sec").alias("duration_sec"),
        F.when(F.col("lineage.upstream_sources").isNotNull(), F.size("lineage.upstream_sources")).alias("n_sources"),
        F.col("artifacts.original_ddl").isNotNull().alias("has_ddl"),
    )


def latest_manifest_rows(manifests: DataFrame) -> DataFrame:
    """The newest manifest of each target, all fields, plus ``target_table``; repeats cannot change which it is.

    Newest is the greatest start time, then execution id, then job id; one
    aggregate per target, combined map-side.
    """
    m = manifests.withColumn("target_table", manifest_target(manifests))
    order = F.struct(F.col("environment.start_at"), F.col("execution_id"), F.col("job_id"))
    fields = [c for c in m.columns if c != "target_table"]
    best = m.groupBy("target_table").agg(F.max_by(F.struct(*fields), order).alias("m"))
    return best.select("target_table", "m.*")


def latest_manifest(manifests: DataFrame) -> DataFrame:
    latest = latest_manifest_rows(manifests)
    return latest.select(
        "target_table",
        "execution_id",
        "job_id",
        F.col("environment.start_at").alias("start_at"),
        F.when(F.col("lineage.upstream_sources").isNotNull(), F.size("lineage.upstream_sources")).alias("n_sources"),
    )


def lineage_edges(manifests: DataFrame) -> DataFrame:
    """Distinct target-to-source edges of each target's newest manifest."""
    latest = latest_manifest_rows(manifests)
    edges = latest.select("target_table", F.explode("lineage.upstream_sources").alias("s"))
    value = F.array_join(
        F.transform(F.map_entries("s.partition_value"), lambda e: F.concat(e["key"], F.lit("="), e["value"])), "/"
    )
    return edges.select(
        "target_table",
        F.lower(F.concat(F.col("s.database"), F.lit("."), F.col("s.table"))).alias("source_table"),
        F.col("s.partition_name").alias("partition_name"),
        value.alias("partition_value"),
        F.col("s.defasagem").alias("defasagem"),
    ).distinct()


def slowest_runs(manifests: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` slowest runs per target.

    The rank filter lets Spark limit each group map-side before the shuffle,
    so a target with very many runs sends only its local top rows.
    """
    runs = distinct_records(manifests).select(
        manifest_target(manifests).alias("target_table"),
        "execution_id",
        "job_id",
        F.col("metrics.total_duration_sec").alias("duration_sec"),
    ).where(F.col("duration_sec").isNotNull())
    w = Window.partitionBy("target_table").orderBy(
        F.col("duration_sec").desc(), F.col("execution_id").asc(), F.col("job_id").asc()
    )
    return (
        runs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("target_table", F.col("rank").cast("int"), "execution_id", "job_id", "duration_sec")
    )


def ddl_changes(manifests: DataFrame) -> DataFrame:
    """Manifests whose recorded DDL differs from the previous one of their target."""
    m = distinct_records(manifests).select(
        manifest_target(manifests).alias("target_table"),
        "execution_id",
        "job_id",
        F.col("environment.start_at").alias("start_at"),
        # only whether it changed matters, so long texts are not sorted along
        F.sha2("artifacts.original_ddl", 256).alias("ddl"),
    ).where(F.col("ddl").isNotNull())
    w = Window.partitionBy("target_table").orderBy("start_at", "execution_id", "job_id")
    return (
        m.withColumn("_prev_ddl", F.lag("ddl").over(w))
        .withColumn("previous_execution_id", F.lag("execution_id").over(w))
        .where(F.col("_prev_ddl").isNotNull() & (F.col("_prev_ddl") != F.col("ddl")))
        .select("target_table", "execution_id", "previous_execution_id")
    )


def run_summary(results: DataFrame) -> DataFrame:
    """Per run and job: partitions, successes, failures, seconds, errors, status."""
    r = results.distinct()
    has_part = F.col("partition").isNotNull()
    summary = r.groupBy("execution_id", "job_id").agg(
        F.count_distinct("partition").alias("n_partitions"),
        F.count_if(has_part & (F.col("status") == "Success")).alias("n_success"),
        F.count_if(has_part & (F.col("status") == "Failed")).alias("n_failed"),
        F.round(F.sum("elapsed_sec"), 2).alias("seconds"),
        F.count_if(F.col("error_message").isNotNull()).alias("n_errors"),
    )
    return summary.withColumn(
        "status", F.when(F.col("n_errors") == 0, F.lit("SUCCESS")).otherwise(F.lit("FAILED"))
    ).select(
        "execution_id",
        "job_id",
        F.col("n_partitions").cast("bigint"),
        F.col("n_success").cast("bigint"),
        F.col("n_failed").cast("bigint"),
        "seconds",
        F.col("n_errors").cast("bigint"),
        "status",
    )


def partition_attempts(results: DataFrame) -> DataFrame:
    """Per job and partition: attempts, failures, latest execution and its outcome.

    Two map-side-combined aggregates: per execution first, then per partition
    with the latest execution chosen by ``max_by``.
    """
    r = results.distinct().where(F.col("partition").isNotNull())
    failed = F.col("status") == "Failed"
    per_run = r.groupBy("job_id", "partition", "execution_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(failed).alias("_nf"),
        F.min(F.when(failed, F.col("error_message"))).alias("_err"),
    )
    return per_run.groupBy("job_id", "partition").agg(
        F.sum("_n").cast("bigint").alias("n_attempts"),
        F.sum("_nf").cast("bigint").alias("n_failed"),
        F.max("execution_id").alias("last_execution_id"),
        F.max_by(F.when(F.col("_nf") > 0, F.lit("Failed")).otherwise(F.lit("Success")), F.col("execution_id")).alias(
            "last_status"
        ),
        F.max_by("_err", F.col("execution_id")).alias("last_error"),
    )


def failed_partition_retry_plan(results: DataFrame, jobs: DataFrame) -> DataFrame:
    attempts = partition_attempts(results).where(F.col("last_status") == "Failed")
    targets = jobs.select("job_id", F.lower(F.trim("target_table")).alias("target_table"))
    return attempts.join(targets, "job_id").select(
        "job_id", "target_table", "partition", "last_execution_id", F.col("last_error").alias("error_message")
    )


def recurring_errors(results: DataFrame) -> DataFrame:
    """Failures grouped by error code (first ``ABC_DEF:`` token of the message other than ``FAILED:``)."""
    code = F.regexp_extract("error_message", r"(?<![A-Z_])(?!FAILED:)([A-Z_]{3,}):", 1)
    r = results.distinct().where(F.col("error_message").isNotNull())
    return (
        r.withColumn("error_code", F.when(code == "", F.lit("OTHER")).otherwise(code))
        .groupBy("error_code")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("execution_id").alias("n_runs"),
            F.count_distinct("job_id").alias("n_jobs"),
            F.min("execution_id").alias("first_run"),
            F.max("execution_id").alias("last_run"),
        )
    )


def owner_reliability(results: DataFrame, jobs: DataFrame) -> DataFrame:
    r = results.distinct().where(F.col("partition").isNotNull())
    owners = jobs.select("job_id", F.trim("owner").alias("owner"))
    return (
        r.join(owners, "job_id")
        .groupBy("owner")
        .agg(
            F.count_distinct("job_id").alias("n_jobs"),
            F.count(F.lit(1)).alias("n_attempts"),
            F.count_if(F.col("status") == "Failed").alias("n_failed"),
        )
        .withColumn("failed_share", F.col("n_failed") / F.col("n_attempts"))
    )


def missing_loads(planned: DataFrame, results: DataFrame) -> DataFrame:
    """Planned ``(job_id, partition_key)`` pairs with no successful load."""
    done = results.where(F.col("status") == "Success").select(
        "job_id", F.col("partition").alias("partition_key")
    )
    return planned.where(F.col("partition_key").isNotNull()).select("job_id", "partition_key").distinct().join(
        done, ["job_id", "partition_key"], "left_anti"
    )


def metrics_reconciliation(manifests: DataFrame, results: DataFrame) -> DataFrame:
    """Manifests whose counters disagree with their partition results."""
    m = distinct_records(manifests).where(F.col("job_id").isNotNull()).select(
        "execution_id",
        "job_id",
        F.col("metrics.partitions_processed").alias("recorded_processed"),
        F.col("metrics.success_count").alias("recorded_success"),
        F.col("metrics.failed_count").alias("recorded_failed"),
    )
    s = run_summary(results).select(
        "execution_id",
        "job_id",
        F.col("n_partitions").alias("derived_processed"),
        F.col("n_success").alias("derived_success"),
        F.col("n_failed").alias("derived_failed"),
    )
    differs = (
        ~F.col("recorded_processed").eqNullSafe(F.col("derived_processed"))
        | ~F.col("recorded_success").eqNullSafe(F.col("derived_success"))
        | ~F.col("recorded_failed").eqNullSafe(F.col("derived_failed"))
    )
    return m.join(s, ["execution_id", "job_id"]).where(differs)


def log_events(logs: DataFrame) -> DataFrame:
    """Log events tagged with their run key and target table."""
    last = F.element_at(F.split("log_file", "/"), -1)
    segments = F.split("log_file", "/")
    return logs.distinct().select(
        F.regexp_extract(last, r"log_(.*)\.json", 1).alias("run_key"),
        F.concat(F.get(segments, 0), F.lit("."), F.get(segments, 1)).alias("target_table"),
        "timestamp",
        "level",
        "module",
        "message",
    )


def log_analytics(logs: DataFrame) -> DataFrame:
    """Per log file: events by severity and the span between first and last event."""
    return (
        logs.distinct()
        .groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("level").isin(*ERROR_LEVELS)).alias("n_errors"),
            F.count_if(F.col("level") == "WARNING").alias("n_warnings"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .withColumn("span_sec", F.timestamp_diff("SECOND", F.col("first_at"), F.col("last_at")).cast("bigint"))
    )
