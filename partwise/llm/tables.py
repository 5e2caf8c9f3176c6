"""Small helpers shared by the text operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from partwise.session import scratch_path
from partwise.sources.tables import table_path

ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
PACKAGE = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Let Spark hand this package to its Python workers, once per application.

    The operators run Python inside tasks; with this a checkout works on a
    cluster without being installed on its machines.
    """
    sc = spark.sparkContext
    name = f"{PACKAGE.name}-package.zip"
    if PACKAGE.is_dir() and name not in sc._python_includes:
        base = Path(tempfile.mkdtemp(prefix="package-"), name).with_suffix("")
        sc.addPyFile(shutil.make_archive(str(base), "zip", PACKAGE.parent, PACKAGE.name))


def prepare(spark: SparkSession) -> None:
    """Set a session up for the text operators.

    Rows with whole texts are large, so batches of 10,000, as Spark sends them to
    Python by default, take much memory. Another setting is left as it is.
    """
    ship_package(spark)
    if spark.conf.get(ROWS_SETTING) == "10000":
        spark.conf.set(ROWS_SETTING, "1000")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` as it is stored."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder once and read it from there afterwards."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
