"""Read the JSON log files that runs leave behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A log file is one JSON array of events.
LOG_FILE = "array<struct<timestamp: timestamp, level: string, logger: string, message: string, module: string>>"


def _below(folder: str, path: Column) -> Column:
    """The part of a file's path below ``folder``, whatever the scheme is written like."""
    name = "/" + folder.rpartition(":")[2].strip("/") + "/"
    return F.substring(path, F.locate(name, path) + len(name), F.length(path))


def read_log_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Events of all log files below ``folder``, and the files that cannot be read.

    The events are those of the ``run_logs`` table: ``log_file`` (path below the
    folder), ``timestamp`` as UTC wall clock, ``level, logger, message, module``;
    repeats stay. A file that is cut off, empty or no JSON array gives no event and
    is listed with its ``log_file`` and the ``content`` that was found.
    """
    def named(path: Column) -> Column:
        return _below(folder, F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).alias("log_file")

    files = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json").text(folder, wholetext=True)
    # the reader passes over files without a byte, but has them in its list
    listed = spark.createDataFrame([(path,) for path in files.inputFiles()], "path string").select(named(F.col("path")))
    files = files.select(named(F.col("_metadata.file_path")), F.col("value").alias("content"))
    # a cut array still has its first events for a lenient reader, and text may follow a whole one
    valid = F.try_parse_json("content").isNotNull() & F.rtrim("content", F.lit(" \t\r\n")).endswith("]")
    events = F.when(valid, F.from_json("content", LOG_FILE))
    read = files.withColumn("events", events)
    seconds = (F.unix_micros("e.timestamp").cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    found = read.select("log_file", F.explode("events").alias("e")).select("log_file", utc.alias("timestamp"), "e.level", "e.logger", "e.message", "e.module")
    empty = listed.join(files.select("log_file"), "log_file", "left_anti").withColumn("content", F.lit(""))
    return found, read.where("events is null").select("log_file", "content").unionAll(empty)
