"""Streaming ingest and monitoring with exactly-once, late-data-safe sinks.

Every stream here writes through ``foreachBatch`` into partitioned Parquet
tables, and uses those tables as its deduplication state: each micro-batch is
deduplicated within itself, then anti-joined against only the stored
partitions it touches (pruned by a bounded list of the batch's days), and
appended. Consequences:

* A batch replayed after a crash finds its rows already stored and adds
  nothing, so restarts from the checkpoint neither lose nor repeat rows.
* Copies of an event arriving any time apart are still recognised: the state
  is the table, not an in-memory store bounded by a watermark.
* Aggregates are recomputed only for the days a batch touched and replace
  exactly those day partitions, so late events update their own period.

Stream progress lives in ``checkpoint``, which must be on shared storage.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partwise.operators.history import ERROR_LEVELS
from partwise.operators.ingest import RULES, split_valid
from partwise.operators.loads import Target, create_table, path_exists
from partwise.sources.schemas import CLICKS


def _key_text(keys: Sequence[str]) -> Column:
    return F.concat_ws("/", *[F.col(k) for k in keys])


def _touched(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Distinct partition keys of a micro-batch (bounded by the days it spans)."""
    return [r[0] for r in df.select(_key_text(keys)).distinct().collect()]


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows stored so far, or none before the first batch has written."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _start(stream: DataFrame, handler, checkpoint: str, once: bool) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        # a handler reads its batch several times
        kept = batch.persist()
        try:
            handler(kept, batch_id)
        finally:
            kept.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def clickstream_stream(
    spark: SparkSession,
    stream: DataFrame,
    target: Target,
    quarantine_path: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Ingest arriving page views into the year/month/day table.

    Valid rows get zero-padded month and day and are stored once per
    ``evento_id`` in their landing partition; invalid rows go to quarantine,
    partitioned by micro-batch id so a replayed batch overwrites its own.
    """
    create_table(spark, target, CLICKS)
    rule = RULES["tb_clickstream"]
    keys = list(target.keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        good, bad = split_valid(batch, rule)
        touched = _touched(good, keys)
        if touched:
            stored = session.table(target.name).where(_key_text(keys).isin(touched)).select("evento_id", *keys)
            new = good.join(stored, ["evento_id", *keys], "left_anti")
            new.select(*session.table(target.name).columns).write.insertInto(target.name)
        (
            bad.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(quarantine_path)
        )

    return _start(stream, handle, checkpoint, once)


# Stored error events and hourly counts of the error stream.
ERROR_EVENTS_SCHEMA = (
    "log_file string, timestamp timestamp_ntz, level string, logger string, message string, "
    "module string, event_day string"
)


def hourly_errors(events: DataFrame) -> DataFrame:
    """Error events and distinct runs per target table and hour."""
    segments = F.split("log_file", "/")
    hour = F.to_timestamp_ntz(F.date_format("timestamp", "yyyy-MM-dd HH:00:00"))
    return events.groupBy(
        F.concat(F.get(segments, 0), F.lit("."), F.get(segments, 1)).alias("target_table"),
        hour.alias("hour"),
        "event_day",
    ).agg(F.count(F.lit(1)).alias("n_errors"), F.count_distinct("log_file").alias("n_runs"))


def error_stream(
    spark: SparkSession,
    stream: DataFrame,
    events_path: str,
    counts_path: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Keep hourly error counts per target table from arriving log events."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        errors = (
            batch.where(F.col("level").isin(*ERROR_LEVELS))
            .distinct()
            .withColumn("event_day", F.date_format("timestamp", "yyyyMMdd"))
        )
        days = _touched(errors, ["event_day"])
        if not days:
            return
        stored = stored_rows(session, events_path, ERROR_EVENTS_SCHEMA).where(F.col("event_day").isin(days))
        errors.join(stored, errors.columns, "left_anti").write.mode("append").partitionBy("event_day").parquet(
            events_path
        )
        day_events = session.read.schema(ERROR_EVENTS_SCHEMA).parquet(events_path).where(F.col("event_day").isin(days))
        (
            hourly_errors(day_events)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_day")
            .parquet(counts_path)
        )

    return _start(stream, handle, checkpoint, once)


ORDER_IDS_SCHEMA = "pedido_id string, valor_total double, order_day string"
ORDER_TOTALS_SCHEMA = "n_orders bigint, revenue double, order_day string"
ERROR_COUNTS_SCHEMA = "target_table string, hour timestamp_ntz, n_errors bigint, n_runs bigint, event_day string"


def order_totals_stream(
    spark: SparkSession,
    stream: DataFrame,
    orders_path: str,
    totals_path: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Maintain orders and revenue per order-creation day from arriving orders.

    Copies of an order are identical, so they share a creation day; each order
    counts once in that day however late or often it lands.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        orders = batch.select(
            "pedido_id", "valor_total", F.date_format(F.to_date("criado_em"), "yyyyMMdd").alias("order_day")
        ).dropDuplicates(["pedido_id", "order_day"])
        days = _touched(orders, ["order_day"])
        if not days:
            return
        stored = stored_rows(session, orders_path, ORDER_IDS_SCHEMA).where(F.col("order_day").isin(days))
        orders.join(stored.select("pedido_id", "order_day"), ["pedido_id", "order_day"], "left_anti").write.mode(
            "append"
        ).partitionBy("order_day").parquet(orders_path)
        day_orders = session.read.schema(ORDER_IDS_SCHEMA).parquet(orders_path).where(F.col("order_day").isin(days))
        (
            day_orders.groupBy("order_day")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("valor_total").alias("revenue"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("order_day")
            .parquet(totals_path)
        )

    return _start(stream, handle, checkpoint, once)
