"""Partitioned Parquet tables: create, load, replace and repair partitions.

A target is a catalog table ``USING parquet`` over an explicit location,
partitioned by text key columns. Every table this module creates carries the
``partitionOverwriteMode=dynamic`` option, so an overwrite replaces only the
partitions present in the written rows and leaves every other partition alone.

Safety rules the loads follow:

* A replacement is one Spark write. If the query fails, the job aborts before
  commit and the old partition files survive.
* ``insertInto`` is positional, so rows are selected in table order and the
  schema is checked before anything is written.
* Window partitions that a load leaves without rows are emptied explicitly with
  a static ``INSERT OVERWRITE ... PARTITION`` of no rows, which keeps them
  registered.
* Rows are rebalanced on the partition keys before a write; adaptive execution
  splits an oversized key into several tasks, so one hot day does not become
  one straggling task, and small days do not scatter into many tiny files.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from typing import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partwise.functions.keys import DEFAULT_PARTITION
from partwise.session import scratch_path


class TableExistsError(RuntimeError):
    """A first load was asked for a table that already exists."""


@dataclass(frozen=True)
class Target:
    """A partitioned table: catalog name, storage folder, partition columns."""

    name: str
    location: str
    keys: tuple[str, ...]


# Result of one partition of a load: key text, mode, outcome and timing.
RESULT_SCHEMA = (
    "partition string, mode string, status string, elapsed_sec double, "
    "rows_written bigint, error_message string"
)


def _quote(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _dynamic_overwrite(spark: SparkSession):
    """Context manager: dynamic partition overwrite for the session, then restore."""

    class _Ctx:
        def __enter__(self):
            self.old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

        def __exit__(self, *exc):
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", self.old)
            return False

    return _Ctx()


def _rebalanced(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *keys) if keys else df


def create_table(spark: SparkSession, target: Target, schema: StructType | str) -> bool:
    """Create an empty partitioned table if it does not exist.

    Existing files under the location are attached at once. Returns True when
    the table was created by this call.
    """
    if table_exists(spark, target.name):
        return False
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [f.name for f in struct.fields]
    missing = [k for k in target.keys if k not in names]
    if missing:
        raise ValueError(f"partition columns {missing} are not in the schema")
    ordered = [f for f in struct.fields if f.name not in target.keys] + [
        struct[k] for k in target.keys
    ]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
    partitioned = ", ".join(f"`{k}`" for k in target.keys)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_ident(target.name)} ({columns}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') "
        + (f"PARTITIONED BY ({partitioned}) " if target.keys else "")
        + f"LOCATION {_quote(target.location)}"
    )
    if target.keys and path_exists(spark, target.location):
        spark.catalog.recoverPartitions(target.name)
    return True


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a folder exists, on any Hadoop-compatible filesystem."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def register_partitions(spark: SparkSession, target: Target) -> None:
    """Attach partition folders already on storage to the catalog entry."""
    spark.catalog.recoverPartitions(target.name)


def first_load(spark: SparkSession, df: DataFrame, target: Target) -> DataFrame:
    """Create the table from ``df``; each row goes to its own key's partition.

    Refuses when the table exists. Returns the table as stored.
    """
    if table_exists(spark, target.name):
        raise TableExistsError(target.name)
    (
        _rebalanced(df, target.keys)
        .write.format("parquet")
        .partitionBy(*target.keys)
        .option("path", target.location)
        .option("partitionOverwriteMode", "dynamic")
        .saveAsTable(target.name)
    )
    return spark.table(target.name)


def full_refresh(spark: SparkSession, df: DataFrame, target: Target) -> DataFrame:
    """Rebuild the table from ``df``, so that no old partition survives; columns may change.

    Rows are written once. New partitions take the place of old ones when the whole
    query has succeeded, so until then the old table is whole. Partitions without new
    rows are emptied next, and the catalog entry is dropped and made again last, over
    files that are all in place. A refresh that stops on the way leaves every partition
    either old or new, and the next one completes it.
    """
    if not target.keys:
        # only partitions can be replaced at the end of a write; a table without them is stored elsewhere first
        staged = scratch_path(spark, "refresh")
        df.write.parquet(staged)
        df = spark.read.schema(df.schema).parquet(staged)
    elif table_exists(spark, target.name):
        register_partitions(spark, target)
    else:
        create_table(spark, target, df.schema)
    obs = Observation()
    written = F.collect_set(F.struct(*[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in target.keys])) if target.keys else F.count(F.lit(1))
    (
        _rebalanced(df, target.keys)
        .observe(obs, written.alias("keys"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*target.keys)
        .parquet(target.location)
    )
    if target.keys:
        new = {tuple(v or DEFAULT_PARTITION for v in key) for key in obs.get.get("keys") or []}
        old = {tuple(unquote(part.split("=", 1)[1]) for part in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {_ident(target.name)}").collect()}
        # one by one: writes to one table share a folder for temporary files
        for key in sorted(old - new):
            clear_partition(spark, target, dict(zip(target.keys, key)))
    spark.sql(f"DROP TABLE IF EXISTS {_ident(target.name)}")
    create_table(spark, target, df.schema)
    return spark.table(target.name)


def _aligned(spark: SparkSession, df: DataFrame, target: Target) -> DataFrame:
    """``df`` with columns in table order; fails early on a schema mismatch."""
    table_cols = spark.table(target.name).columns
    missing = [c for c in table_cols if c not in df.columns]
    extra = [c for c in df.columns if c not in table_cols]
    if missing or extra:
        raise ValueError(f"schema differs from {target.name}: missing {missing}, extra {extra}")
    return df.select(*table_cols)


@dataclass(frozen=True)
class WriteStats:
    """Key tuples a write touched and the number of rows it wrote."""

    keys: frozenset
    rows: int


def write_partitions(spark: SparkSession, df: DataFrame, target: Target, balanced: bool = False) -> WriteStats:
    """Replace every partition present in ``df`` and nothing else.

    Rows are dealt out by partition first, unless they are ``balanced`` already.

    The written keys and row count are gathered by an :class:`Observation`
    during the write itself, so the query runs once; the key set is bounded by
    the number of partitions written.
    """
    obs = Observation()
    key_struct = F.struct(*[F.col(k) for k in target.keys])
    # adaptive execution drops the rebalancing of an empty result with all below it, so rows are counted above it
    counted = _rebalanced(_aligned(spark, df, target), () if balanced else target.keys)
    counted = counted.observe(obs, F.collect_set(key_struct).alias("keys"), F.count(F.lit(1)).alias("rows"))
    with _dynamic_overwrite(spark):
        counted.write.insertInto(target.name, overwrite=True)
    metrics = obs.get
    return WriteStats(frozenset(tuple(r) for r in (metrics.get("keys") or [])), int(metrics.get("rows") or 0))


def clear_partition(spark: SparkSession, target: Target, spec: dict[str, str]) -> None:
    """Remove the rows of one partition, leaving it registered and empty.

    ``spec`` must name every partition column and nothing else; otherwise
    nothing changes and ``ValueError`` is raised.
    """
    if set(spec) != set(target.keys) or len(spec) != len(target.keys):
        raise ValueError(f"partition spec {sorted(spec)} does not match keys {list(target.keys)}")
    data_fields = [f for f in spark.table(target.name).schema.fields if f.name not in target.keys]
    part = ", ".join(f"`{k}` = {_quote(spec[k])}" for k in target.keys)
    cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_fields)
    spark.sql(f"INSERT OVERWRITE TABLE {_ident(target.name)} PARTITION ({part}) SELECT {cols} WHERE false")


def overwrite_partition(
    spark: SparkSession, df: DataFrame, target: Target, spec: dict[str, str]
) -> DataFrame:
    """Replace one partition with ``df``, stamping every row with its key.

    Rows keep their other columns; the partition columns are overwritten with
    the values of ``spec``. A failing query leaves the old rows in place. An
    empty result empties the partition.
    """
    if set(spec) != set(target.keys):
        raise ValueError(f"partition spec {sorted(spec)} does not match keys {list(target.keys)}")
    stamped = df
    for k, v in spec.items():
        stamped = stamped.withColumn(k, F.lit(v).cast("string"))
    written = write_partitions(spark, stamped, target)
    if written.rows == 0:
        clear_partition(spark, target, spec)
    return spark.table(target.name)


def _results(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), RESULT_SCHEMA)


def load_partitions(
    spark: SparkSession,
    target: Target,
    keys: Sequence[str],
    transform: Callable[[Sequence[str]], DataFrame],
    placement: str = "by_value",
    isolate_failures: bool = True,
) -> DataFrame:
    """Load a window of partitions of a single-key target idempotently.

    ``transform(keys)`` returns the rows for the given window keys, with the
    key column. With placement ``by_value`` each row goes to its own key and
    rows outside the window are dropped, so no other partition is touched; with
    ``stamp`` the transform is called once per key and every row it returns is
    written to that key.

    A missing table is created first, over partitions that its location may still
    hold. The window is then replaced with one dynamic overwrite, and window
    partitions that received no rows are emptied. If the whole-window write fails
    and ``isolate_failures`` is set, each key is retried on its own: failed keys
    keep their old rows and are reported, the rest continue.

    Returns one result row per window key: partition, mode, status, its share of
    the seconds, rows written and the error message of a failure.
    """
    if len(target.keys) != 1:
        raise ValueError("window loads need a single partition column")
    key = target.keys[0]
    keys = list(dict.fromkeys(keys))
    if not keys:
        return _results(spark, [])

    def rows_for(batch: Sequence[str]) -> DataFrame:
        if placement == "stamp":
            parts = [transform([k]).withColumn(key, F.lit(k)) for k in batch]
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out
        return transform(batch).where(F.col(key).isin(list(batch)))

    started = time.monotonic()

    def share(n: int = 1) -> float:
        return round((time.monotonic() - started) / n, 3)

    mode, planned = "incremental", None
    if not table_exists(spark, target.name):
        mode = "incremental" if path_exists(spark, target.location) else "first_load"
        errors = {}
        # the window's own query has the schema; if it fails, that of a single key may not
        for batch in [keys, *([k] for k in keys)]:
            try:
                planned = rows_for(batch)
                create_table(spark, target, planned.schema)
                planned = planned if batch is keys else None
                break
            except Exception as error:
                errors |= dict.fromkeys(batch, str(error))
        else:
            return _results(spark, [(k, mode, "Failed", share(len(keys)), None, errors[k]) for k in keys])

    def replace(batch: Sequence[str], rows: DataFrame | None = None) -> None:
        written = {k[0] for k in write_partitions(spark, rows_for(batch) if rows is None else rows, target).keys}
        if mode == "incremental":
            for k in batch:
                if k not in written:
                    clear_partition(spark, target, {key: k})

    try:
        replace(keys, planned)
        seconds = share(len(keys))
        counts = _partition_counts(spark, target, keys)
        return _results(spark, [(k, mode, "Success", seconds, counts.get(k, 0), None) for k in keys])
    except Exception as whole_error:
        if not isolate_failures or len(keys) == 1:
            return _results(spark, [(k, mode, "Failed", share(len(keys)), None, str(whole_error)) for k in keys])
    results = []
    for k in keys:
        started = time.monotonic()
        try:
            replace([k])
            results.append((k, "Success", share(), None))
        except Exception as error:
            results.append((k, "Failed", share(), str(error)))
    counts = _partition_counts(spark, target, [k for k, status, *_ in results if status == "Success"])
    return _results(spark, [(k, mode, status, seconds, counts.get(k, 0) if error is None else None, error) for k, status, seconds, error in results])


def _partition_counts(spark: SparkSession, target: Target, keys: Sequence[str]) -> dict[str, int]:
    """Row count per window key, read back from the target with partition pruning."""
    if not keys:
        return {}
    key = target.keys[0]
    rows = (
        spark.table(target.name).where(F.col(key).isin(list(keys))).groupBy(key).count().collect()
    )
    return {r[0]: r[1] for r in rows}


def partition_row_count(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows per requested key, zero for keys without rows.

    ``keys`` is a one-column DataFrame of requested key values. The table side
    is aggregated first (map-side partial counts), then joined to the request.
    """
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        keys.select(F.col(keys.columns[0]).alias(key))
        .distinct()
        .join(counts, key, "left")
        .select(key, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    )
