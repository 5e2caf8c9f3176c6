"""Long loads that go on where they stopped, and reload only what has changed.

A load runs in batches of partitions and records each batch in a journal, with the
version of the input that every partition was loaded from. A partition is loaded
if the journal has no success for its present version. The same rule thus restarts
a stopped backfill, tries failures again, and reloads days whose sources were
corrected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.operators.loads import RESULT_SCHEMA, Target, load_partitions, path_exists, table_exists

#: Partitions that are written together; after a failure, so many are tried one by one.
BATCH = 32

JOURNAL_SCHEMA = f"{RESULT_SCHEMA}, version string, recorded_at timestamp"


def content_versions(sources: Sequence[tuple[DataFrame, Column]], keys: Sequence[str]) -> dict[str, str]:
    """A fingerprint of the source rows behind each key, whatever their order; repeats count.

    Each source comes with the target key that a row belongs to. The rows are summed
    up where they are read, so only one small row for each key and source is shuffled.
    """
    parts = []
    for i, (rows, key) in enumerate(sources):
        # the hash passes over nulls, so where they are is hashed as well
        nulls = F.array(*(F.col(c).isNull() for c in rows.columns))
        hashes = [F.sum(F.xxhash64(F.lit(seed), nulls, *rows.columns).cast("decimal(38,0)")) for seed in (1, 2)]
        marked = rows.withColumn("_key", key).where(F.col("_key").isin(list(keys)))
        parts.append(marked.groupBy("_key").agg(F.concat_ws(":", F.lit(i), F.count("*"), *hashes).alias("part")))
    found = reduce(DataFrame.unionAll, parts).groupBy("_key").agg(F.array_join(F.sort_array(F.collect_list("part")), ";").alias("version"))
    return dict.fromkeys(keys, "") | {r["_key"]: r.version for r in found.collect()}


def journaled_load(
    spark: SparkSession,
    target: Target,
    keys: Sequence[str],
    transform: Callable[[Sequence[str]], DataFrame],
    journal: str,
    versions: Mapping[str, str],
    placement: str = "by_value",
    batch: int = BATCH,
) -> DataFrame:
    """Load the keys whose version is not in the journal yet, as :func:`load_partitions` does.

    ``journal`` is the folder of the journal, which is made when missing; without the
    target's files it counts for nothing. ``versions`` has a text for each key: a
    fingerprint of its sources, or the name of a backfill that is to run once.
    Returns a result row for each key, with the version: partitions that were skipped
    have the mode ``skipped`` and the rows and time of their last load. A failed one
    keeps its old rows and is tried again by the next run.
    """
    done = {}
    if path_exists(spark, journal) and (table_exists(spark, target.name) or path_exists(spark, target.location)):
        history = spark.read.schema(JOURNAL_SCHEMA).parquet(journal).where((F.col("status") == "Success") & F.col("partition").isin(list(keys)))
        newest = history.groupBy("partition").agg(F.max_by(F.struct("*"), "recorded_at").alias("last"))
        done = {r.partition: r["last"] for r in newest.collect() if r["last"].version == versions[r.partition]}
    results = [(k, "skipped", "Success", done[k].elapsed_sec, done[k].rows_written, None, versions[k]) for k in keys if k in done]
    left = [k for k in dict.fromkeys(keys) if k not in done]
    for at in range(0, len(left), batch):
        loaded = [(*r, versions[r.partition]) for r in load_partitions(spark, target, left[at : at + batch], transform, placement=placement).collect()]
        entries = spark.createDataFrame(loaded, f"{RESULT_SCHEMA}, version string")
        entries.withColumn("recorded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(journal)
        results += loaded
    return spark.createDataFrame(results, f"{RESULT_SCHEMA}, version string")
