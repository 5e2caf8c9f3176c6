"""Upstream readiness: what the catalog lists, what each job needs, and the verdict.

The catalog listing is a table of ``(table_name, partition_spec, key_types)``
rows, one per registered partition (``SHOW PARTITIONS`` output of every table,
or a snapshot of the metastore). All checks for all jobs are computed with two
joins and one aggregate; nothing is probed one partition at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwise.functions.keys import (
    DAY,
    DAY_NAMES,
    DEFAULT_PARTITION,
    MONTH,
    MONTH_NAMES,
    YEAR,
    YEAR_NAMES,
    shift_date,
    spec_date,
    spec_grain,
    spec_parts,
    to_date_strict,
)
from partwise.plans.windows import plan_windows, steps_between, truncate_to_unit

APPROVED, BLOCKED = "APPROVED", "BLOCKED"


def normalize_name(c: Column | str) -> Column:
    """Table names are trimmed and compared in lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def listing_rows(listing: DataFrame) -> DataFrame:
    """Distinct ``(table_name, partition_spec, key_types)`` with normalised names."""
    return listing.select(
        normalize_name("table_name").alias("table_name"), "partition_spec", "key_types"
    ).distinct()


def partition_inventory(listing: DataFrame) -> DataFrame:
    """One row per registered partition and key part."""
    rows = listing_rows(listing).select(
        "table_name", "partition_spec", "key_types", F.posexplode(spec_parts("partition_spec")).alias("pos", "part")
    )
    value = F.col("part.value")
    exploded = rows.select(
        "table_name",
        "partition_spec",
        (F.col("pos") + 1).alias("position"),
        F.col("part.name").alias("key_name"),
        F.when(value == DEFAULT_PARTITION, F.lit(None).cast("string")).otherwise(value).alias("key_value"),
        F.try_element_at("key_types", F.col("pos") + 1).alias("key_type"),
    )
    return exploded.groupBy("table_name", "partition_spec", "position").agg(
        F.min("key_name").alias("key_name"),
        F.min("key_value").alias("key_value"),
        F.min("key_type").alias("key_type"),
    )


def _rank_part(value: Column, key_type: Column) -> Column:
    """Sort key of one partition value under its declared type."""
    t = F.lower(F.coalesce(key_type, F.lit("string")))
    v = F.when(value != DEFAULT_PARTITION, value)
    is_int = t.contains("int")
    is_num = t.startswith("decimal") | t.isin("float", "double", "real")
    as_long = F.when(is_int, v.try_cast("bigint"))
    as_num = F.when(is_num, v.try_cast("double"))
    ok = F.when(is_int, as_long.isNotNull()).when(is_num, as_num.isNotNull()).otherwise(v.isNotNull())
    return F.struct(
        ok.cast("int").alias("ok"),
        F.coalesce(as_long, F.lit(0)).alias("l"),
        F.coalesce(as_num, F.lit(0.0)).alias("d"),
        F.when(~is_int & ~is_num, F.coalesce(v, F.lit(""))).otherwise(F.lit("")).alias("s"),
    )


def latest_partition(listing: DataFrame) -> DataFrame:
    """Newest registered partition per table, comparing parts by declared type."""
    rows = listing_rows(listing)
    rank = F.transform(
        spec_parts("partition_spec"),
        lambda p, i: _rank_part(p["value"], F.try_element_at("key_types", i + 1)),
    )
    return rows.groupBy("table_name").agg(
        F.max_by("partition_spec", F.struct(rank.alias("r"), F.col("partition_spec"))).alias("latest_spec")
    )


def newest_partitions(listing: DataFrame, tables: dict[str, str]) -> dict[str, dict[str, str] | None]:
    """Newest partition of a job's sources, as its manifest records them; none where nothing is listed.

    ``tables`` gives the name in the listing for each source. No source is read.
    """
    listed = listing.where(normalize_name("table_name").isin(list(tables.values())))
    latest = {r.table_name: dict(part.split("=", 1) for part in r.latest_spec.split("/")) for r in latest_partition(listed).collect()}
    return {source: latest.get(name) for source, name in tables.items()}


def declared_sources(jobs: DataFrame) -> DataFrame:
    """``job_id, source_table, key_names, lag`` per declared source, names normalised."""
    return jobs.select("job_id", F.explode("sources").alias("s")).select(
        "job_id",
        normalize_name("s.source_table").alias("source_table"),
        F.col("s.key_names").alias("key_names"),
        F.coalesce(F.col("s.lag"), F.lit(0)).alias("lag"),
    )


def source_freshness(jobs: DataFrame, listing: DataFrame) -> DataFrame:
    """Per declared source: key names and newest registered partition."""
    per_source = declared_sources(jobs).groupBy("job_id", "source_table").agg(
        F.min(F.array_join("key_names", "/")).alias("key_names")
    )
    latest = latest_partition(listing).withColumnRenamed("table_name", "source_table")
    return per_source.join(latest, "source_table", "left").select(
        "job_id", "source_table", "key_names", "latest_spec"
    )


def stale_sources(jobs: DataFrame, listing: DataFrame) -> DataFrame:
    """Days between each job's run date and its sources' newest partition."""
    fresh = source_freshness(jobs, listing).withColumn("latest_day", spec_date("latest_spec"))
    return (
        fresh.where(F.col("latest_day").isNotNull())
        .join(jobs.select("job_id", "as_of"), "job_id")
        .select(
            "job_id",
            "source_table",
            "latest_day",
            F.datediff("as_of", "latest_day").cast("int").alias("days_behind"),
        )
    )


def _finest_unit(names: Column) -> Column:
    lowered = F.transform(names, lambda n: F.lower(n))

    def has(group: tuple[str, ...]) -> Column:
        return F.exists(lowered, lambda n: n.isin(*group))

    return F.when(has(DAY_NAMES), F.lit(DAY)).when(has(MONTH_NAMES), F.lit(MONTH)).when(
        has(YEAR_NAMES), F.lit(YEAR)
    )


def _format_part(name: Column, key_type: Column, day: Column) -> Column:
    """Value of one key part for ``day``: padded text, or a plain integer when int-typed."""
    n = F.lower(name)
    is_int = F.coalesce(F.lower(key_type).contains("int"), F.lit(False))

    def pad_or_int(pattern: str, number: Column) -> Column:
        return F.when(is_int, number.cast("string")).otherwise(F.date_format(day, pattern))

    return (
        F.when(n == "anomesdia", F.date_format(day, "yyyyMMdd"))
        .when(n == "data", F.date_format(day, "yyyy-MM-dd"))
        .when(n == "anomes", F.date_format(day, "yyyyMM"))
        .when(n.isin(*YEAR_NAMES), pad_or_int("yyyy", F.year(day)))
        .when(n.isin("mes", "month"), pad_or_int("MM", F.month(day)))
        .when(n.isin("dia", "day"), pad_or_int("dd", F.dayofmonth(day)))
        .otherwise(F.date_format(day, "yyyy-MM-dd"))
    )


def _canonical_spec(spec: Column, key_types: Column) -> Column:
    """Spec text with int-typed parts written as plain integers, for matching."""
    return F.array_join(
        F.transform(
            spec_parts(spec),
            lambda p, i: F.concat(
                p["name"],
                F.lit("="),
                F.when(
                    F.coalesce(F.lower(F.try_element_at(key_types, i + 1)).contains("int"), F.lit(False)),
                    F.coalesce(p["value"].try_cast("bigint").cast("string"), p["value"]),
                ).otherwise(p["value"]),
            ),
        ),
        "/",
    )


def _expected_partitions(window: DataFrame, jobs: DataFrame, listing: DataFrame) -> DataFrame:
    """Source partitions that target partitions need, with ``_match`` as the listing has them.

    ``window`` has ``job_id, target_partition, partition_date``. The key's first day
    is written in the source's key names and moved back by the source's lag in the
    unit of its finest key.
    """
    sources = declared_sources(jobs).select("job_id", "source_table", "key_names", F.col("lag").alias("lag_applied")).distinct()
    rows = listing_rows(listing)
    types = rows.groupBy(F.col("table_name").alias("source_table")).agg(F.min("key_types").alias("key_types"))
    return (
        window.join(sources, "job_id")
        .join(types, "source_table", "left")
        .withColumn("_unit", _finest_unit(F.col("key_names")))
        .withColumn("_day", shift_date(F.col("partition_date"), F.col("_unit"), F.col("lag_applied")))
        .withColumn(
            "expected_spec",
            F.array_join(
                F.transform(
                    "key_names",
                    lambda n, i: F.concat(
                        n, F.lit("="), _format_part(n, F.try_element_at("key_types", i + 1), F.col("_day"))
                    ),
                ),
                "/",
            ),
        )
        .withColumn("_match", _canonical_spec(F.col("expected_spec"), F.col("key_types")))
    )


def readiness_checks(jobs: DataFrame, listing: DataFrame) -> DataFrame:
    """One check per target window key and declared source.

    The source partition that the key needs is looked up in the listing (int-typed
    parts compared as integers). A source declared with several lags or key names is
    checked for each.
    """
    window = plan_windows(jobs).where(F.col("partition_key").isNotNull()).select(
        "job_id", F.col("partition_key").alias("target_partition"), "partition_date"
    )
    checks = _expected_partitions(window, jobs, listing)
    registered = listing_rows(listing).select(
        F.col("table_name").alias("source_table"),
        _canonical_spec(F.col("partition_spec"), F.col("key_types")).alias("_match"),
        F.lit(True).alias("_listed"),
    ).distinct()
    return checks.join(registered, ["source_table", "_match"], "left").select(
        "job_id",
        "target_partition",
        "source_table",
        "expected_spec",
        F.col("lag_applied").cast("int").alias("lag_applied"),
        F.coalesce("_listed", F.lit(False)).alias("exists"),
    )


def late_source_reloads(results: DataFrame, jobs: DataFrame, listing: DataFrame) -> DataFrame:
    """Partitions whose latest load came before one of their source partitions arrived.

    A load's time is that in its execution id; a source partition arrives when the
    catalog first lists it. Returns ``job_id, partition, loaded_at, ready_at`` (the last
    arrival), ``n_late`` and ``n_missing``, the source partitions that came later and
    those that are not there yet. Loads without a late one have no row, nor have
    partitions whose name is no date.
    """
    at = F.try_to_timestamp(F.regexp_extract("execution_id", r"^exec_(\d{8}_\d{6})", 1), F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz")
    done = results.where((F.col("status") == "Success") & F.col("partition").isNotNull())
    loads = done.groupBy("job_id", F.col("partition").alias("target_partition")).agg(F.max(at).alias("loaded_at"))
    key = F.col("target_partition")
    forms = ((r"^\d{8}$", key, "yyyyMMdd"), (r"^\d{4}-\d\d-\d\d$", key, "yyyy-MM-dd"), (r"^\d{6}$", key, "yyyyMM"), (r"^\d{4}$", F.concat(key, F.lit("01")), "yyyyMM"))
    day = F.coalesce(*(F.when(key.rlike(form), to_date_strict(text, pattern)) for form, text, pattern in forms))
    loads = loads.withColumn("partition_date", day).where("partition_date is not null and loaded_at is not null")
    arrived = listing.groupBy(
        normalize_name("table_name").alias("source_table"), _canonical_spec(F.col("partition_spec"), F.col("key_types")).alias("_match")
    ).agg(F.min("registered_at").alias("arrived_at"))
    needed = _expected_partitions(loads, jobs, listing).join(arrived, ["source_table", "_match"], "left")
    late = F.col("arrived_at") > F.col("loaded_at")
    return needed.groupBy("job_id", F.col("target_partition").alias("partition"), "loaded_at").agg(
        F.max("arrived_at").alias("ready_at"), F.count_if(late).alias("n_late"), F.count_if(F.col("arrived_at").isNull()).alias("n_missing")
    ).where("n_late > 0").select("job_id", "partition", "loaded_at", "ready_at", "n_late", "n_missing")


def readiness_verdict(jobs: DataFrame, checks: DataFrame) -> DataFrame:
    """APPROVED unless a check fails; jobs without checks are approved."""
    per_job = checks.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_checks"), F.count_if(~F.col("exists")).alias("n_failed")
    )
    return (
        jobs.select("job_id")
        .join(per_job, "job_id", "left")
        .select(
            "job_id",
            F.when(F.coalesce("n_failed", F.lit(0)) > 0, F.lit(BLOCKED)).otherwise(F.lit(APPROVED)).alias("status"),
            F.coalesce("n_checks", F.lit(0)).cast("bigint").alias("n_checks"),
            F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
        )
    )


def audited_verdicts(jobs: DataFrame, listing: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Checks and verdicts of one gate, appended to the audit tables in ``folder`` and read back."""
    spark, gate = jobs.sparkSession, uuid.uuid4().hex
    found = []
    for name in ("checks", "verdicts"):
        rows = readiness_verdict(jobs, found[0]) if found else readiness_checks(jobs, listing)
        rows.withColumns({"gate": F.lit(gate), "audited_at": F.current_timestamp()}).write.mode("append").parquet(f"{folder}/{name}")
        found.append(spark.read.parquet(f"{folder}/{name}").where(F.col("gate") == gate).select(*rows.columns))
    return found[0], found[1]


def partition_gap_report(listing: DataFrame) -> DataFrame:
    """Per table: grain-step dates between its first and last partition that no spec covers."""
    specs = (
        listing_rows(listing)
        .where(~F.col("partition_spec").contains(DEFAULT_PARTITION))
        .select("table_name", spec_date("partition_spec").alias("d"), spec_grain("partition_spec").alias("g"))
    )
    per_table = specs.groupBy("table_name").agg(
        F.count_if(F.col("d").isNull()).alias("_bad"),
        F.max(F.col("g") == DAY).alias("_has_day"),
        F.max(F.col("g") == MONTH).alias("_has_month"),
        F.min("d").alias("_first"),
        F.max("d").alias("_last"),
    )
    grain = F.when(F.col("_has_day"), F.lit(DAY)).when(F.col("_has_month"), F.lit(MONTH)).otherwise(F.lit(YEAR))
    tables = per_table.where(F.col("_bad") == 0).select(
        "table_name",
        grain.alias("grain"),
        truncate_to_unit(F.col("_first"), grain).alias("_first"),
        truncate_to_unit(F.col("_last"), grain).alias("_last"),
    )
    steps = steps_between(F.col("_first"), F.col("_last"), F.col("grain"))
    expected = tables.select(
        "table_name", "grain", "_first", F.explode(F.sequence(F.lit(0), steps)).alias("_i")
    ).select("table_name", shift_date(F.col("_first"), F.col("grain"), -F.col("_i")).alias("missing_day"))
    covered = specs.join(tables.select("table_name", "grain"), "table_name").select(
        "table_name", truncate_to_unit(F.col("d"), F.col("grain")).alias("missing_day")
    )
    return expected.join(covered, ["table_name", "missing_day"], "left_anti").select("table_name", "missing_day")
