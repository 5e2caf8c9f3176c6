"""Readers for the input and control tables.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Every read passes the declared schema, so nothing is inferred and only the
columns a query uses are scanned (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise.sources.schemas import SCHEMAS

#: Input of one micro-batch. A backlog of any size is then worked off in parts that a cluster can cache.
BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream a whole input table, be it one file or a folder of part files, about ``max_bytes`` at a time."""
    path = table_path(data_dir, name)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return read_stream(spark, path, name, max_bytes=max_bytes)
    return read_stream(spark, data_dir, name, glob=f"{name}.parquet", max_bytes=max_bytes)


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    glob: str | None = None,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with ``name``'s schema.

    ``glob`` restricts which file names are taken (a landing folder may hold
    several feeds); ``max_files`` or ``max_bytes`` limits a micro-batch, which has one
    file at least.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(folder)
