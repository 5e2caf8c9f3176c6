"""What Spark's catalog and the storage know about loaded tables, without reading their rows.

Partitions come from the catalog in the form of the ``partition_listing`` table,
so everything that reads a snapshot of it (inventory, freshness, readiness) works
on the live catalog as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.functions.keys import DEFAULT_PARTITION, spec_parts
from partwise.sources.schemas import PARTITION_LISTING


def database_tables(spark: SparkSession, database: str) -> dict[str, str]:
    """Every table of a database, as the mapping that :func:`catalog_partitions` takes."""
    found = [t for t in spark.catalog.listTables(database) if not t.isTemporary]
    return {f"{database}.{t.name}": f"{database}.{t.name}" for t in found}


def partition_columns(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """Name and type of each key column of a table, in order."""
    return [(c.name, c.dataType) for c in spark.catalog.listColumns(table) if c.isPartition]


def catalog_partitions(spark: SparkSession, tables: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Registered partitions of the given tables: ``table_name, partition_spec, key_types, registered_at``.

    A mapping gives the name under which each catalog table is listed. Values are
    as stored, with signs that a folder name cannot hold written as ``%XX``. Tables
    without partitions have no rows; the catalog does not tell when a partition was
    registered, so that column is null.
    """
    named = tables if isinstance(tables, Mapping) else {t: t for t in tables}
    listed = []
    for name, table in named.items():
        types = [kind for _, kind in partition_columns(spark, table)]
        if types:
            listed.append(spark.sql(f"SHOW PARTITIONS {table}").select(
                F.lit(name).alias("table_name"), F.col("partition").alias("partition_spec"),
                F.array(*map(F.lit, types)).alias("key_types"), F.lit(None).cast("timestamp_ntz").alias("registered_at")))
    return reduce(DataFrame.unionAll, listed) if listed else spark.createDataFrame([], PARTITION_LISTING)


def _key_values(spec: Column, keys: list[str]) -> list[Column]:
    """Values of a partition's folder name as columns; null where it stands for an empty or missing value."""
    def value(i: int) -> Column:
        text = F.get(spec_parts(spec), F.lit(i))["value"]
        return F.when(text != DEFAULT_PARTITION, F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))))

    return [value(i).alias(k) for i, k in enumerate(keys)]


def table_storage(spark: SparkSession, table: str) -> DataFrame:
    """Rows, files and bytes of every partition that the catalog lists, to find those worth compacting.

    Returns the key columns as text, ``n_rows, n_files, n_bytes``; a table without
    key columns has one row. Rows are counted from the footers of the files, and
    files are listed, not read, each once. Partitions are expected in their folders
    below the table's own.
    """
    keys = [name for name, _ in partition_columns(spark, table)]
    zero = F.lit(0).cast("long")
    listed = spark.sql(f"SHOW PARTITIONS {table}").select(*_key_values(F.col("partition"), keys)) if keys else spark.range(1).select()
    rows = spark.table(table).groupBy(*keys).agg(F.count("*").alias("n_rows"))
    parts = [
        listed.select(*keys, F.lit(1).alias("listed"), zero.alias("n_rows"), zero.alias("n_files"), zero.alias("n_bytes")),
        rows.select(*(F.when(F.col(k).cast("string") != "", F.col(k).cast("string")).alias(k) for k in keys), F.lit(0), "n_rows", zero, zero),
    ]
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    # the source for whole files gives their names and sizes, and opens them only for their content
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    folders = F.split("path", "/")
    spec = F.array_join(F.slice(folders, F.size(folders) - len(keys), F.lit(len(keys))), "/")
    parts.append(files.select(*_key_values(spec, keys), F.lit(0), zero, F.lit(1).cast("long"), "length"))
    sums = [F.sum(c).alias(c) for c in ("n_rows", "n_files", "n_bytes")]
    return reduce(DataFrame.unionAll, parts).groupBy(*keys).agg(F.max("listed").alias("listed"), *sums).where("listed = 1").drop("listed")
