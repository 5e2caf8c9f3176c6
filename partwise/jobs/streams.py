"""Streaming jobs run to completion over the files present in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.jobs.common import workspace
from partwise.sources.tables import stream_table
from partwise.streaming import jobs as S


def clickstream_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page views into the year/month/day table; returns the table."""
    ws = workspace(spark, "clickstream_stream")
    target = ws.target("clicks_stream", ("year", "month", "day"))
    stream = stream_table(spark, data_dir, "tb_clickstream")
    S.clickstream_stream(spark, stream, target, ws.path("quarantine"), ws.path("progress")).awaitTermination()
    return spark.table(target.name).select(
        "evento_id", "cliente_id", "pagina_acessada", "tempo_sessao", "event_ts", "year", "month", "day"
    )


def run_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream run logs into hourly error counts per target table."""
    ws = workspace(spark, "run_error_stream")
    stream = stream_table(spark, data_dir, "run_logs")
    S.error_stream(spark, stream, ws.path("events"), ws.path("counts"), ws.path("progress")).awaitTermination()
    counts = S.stored_rows(spark, ws.path("counts"), S.ERROR_COUNTS_SCHEMA)
    return counts.select("target_table", "hour", "n_errors", "n_runs")


# Error events per target table and hour, repeats once.
RUN_ERROR_STREAM_SQL = """
SELECT split_part(log_file, '/', 1) || '.' || split_part(log_file, '/', 2) AS target_table,
       date_trunc('hour', timestamp) AS hour, count(*) AS n_errors, count(DISTINCT log_file) AS n_runs
FROM (SELECT DISTINCT * FROM run_logs) WHERE level IN ('ERROR', 'CRITICAL')
GROUP BY 1, 2
"""


def orders_stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into orders and revenue per creation day."""
    ws = workspace(spark, "orders_stream")
    stream = stream_table(spark, data_dir, "tb_pedidos")
    S.order_totals_stream(spark, stream, ws.path("orders"), ws.path("totals"), ws.path("progress")).awaitTermination()
    return S.stored_rows(spark, ws.path("totals"), S.ORDER_TOTALS_SCHEMA).select(
        F.to_date("order_day", "yyyyMMdd").alias("day"), "n_orders", "revenue"
    )


# Orders (once per id) and revenue per creation day.
ORDERS_STREAM_DAILY_TOTALS_SQL = """
SELECT CAST(criado_em AS DATE) AS day, count(*) AS n_orders, sum(valor_total) AS revenue
FROM (SELECT DISTINCT pedido_id, criado_em, valor_total FROM tb_pedidos)
GROUP BY 1
"""
