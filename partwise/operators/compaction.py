"""Merge the small files that streams and frequent loads leave in a table's partitions."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.operators.loads import Target, write_partitions

#: Bytes of a file that needs no merging.
FILE_BYTES = 128 << 20


def partition_files(table: DataFrame, keys: tuple[str, ...], file_bytes: int = FILE_BYTES) -> DataFrame:
    """Files and bytes of each partition with rows, and the files that its size warrants."""
    files = table.select(*keys, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(*keys).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes")).withColumn(
        "needed", F.ceil(F.col("bytes") / file_bytes).cast("long"))


def compact(spark: SparkSession, target: Target, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite every partition that has more files than it needs, and leave the others alone.

    The new files replace the old ones in one commit, so a failed rewrite changes
    nothing. Returns the rewritten partitions with ``files_before`` and
    ``files_after``; a second run finds none.
    """
    table = spark.table(target.name)
    # as many rows as there are partitions to rewrite
    rows = partition_files(table, target.keys, file_bytes).where("files > needed").collect()
    *first, total = accumulate((r.needed for r in rows), initial=0)
    found = spark.createDataFrame(
        [(*(r[k] for k in target.keys), r.files, r.needed, n) for r, n in zip(rows, first)],
        ", ".join([*(f"_{k} string" for k in target.keys), "files_before long, needed long, first long"]))
    if not rows:
        return found.select(*(F.col(f"_{k}").alias(k) for k in target.keys), "files_before", F.col("needed").alias("files_after"))

    def matched(df: DataFrame) -> DataFrame:
        same = F.lit(True)
        for k in target.keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        return df.join(F.broadcast(found), same)

    # each share of a partition goes to a task of its own and becomes one file
    share = F.pmod(F.xxhash64(*table.columns), "needed")
    merged = matched(table).repartitionById(total, (F.col("first") + share).cast("int")).select(*table.columns)
    write_partitions(spark, merged, target, balanced=True)
    spark.catalog.refreshTable(target.name)
    after = matched(partition_files(spark.table(target.name), target.keys, file_bytes).drop("needed"))
    return after.select(*target.keys, "files_before", F.col("files").alias("files_after"))
