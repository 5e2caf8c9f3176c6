"""Ingest jobs: validate raw feeds into partitioned tables, report key quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.jobs.common import tables, workspace
from partwise.operators import ingest as I


def ingested_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Load a raw feed into a table of its own and return that table's name."""
    (df,) = tables(spark, data_dir, name)
    rule = I.RULES[name]
    ws = workspace(spark, f"{name}_ingest")
    target = ws.target(name, rule.keys)
    I.ingest(spark, df, rule, target, ws.path("quarantine"), batch=dt.date.today().strftime("%Y%m%d"))
    return target.name


def _ingest(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.table(ingested_table(spark, data_dir, name))


def orders_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid daily orders, one row per order; invalid keys quarantined."""
    return _ingest(spark, data_dir, "tb_pedidos")


ORDERS_DAILY_INGEST_SQL = """
SELECT DISTINCT * FROM tb_pedidos
WHERE regexp_full_match(anomesdia, '\\d{8}') AND try_strptime(anomesdia, '%Y%m%d') IS NOT NULL
  AND pedido_id IS NOT NULL
"""


def billing_monthly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid monthly billing rows; restated rows kept, exact repeats once."""
    return _ingest(spark, data_dir, "tb_faturamento_cliente")


BILLING_MONTHLY_INGEST_SQL = """
SELECT DISTINCT * FROM tb_faturamento_cliente WHERE regexp_full_match(anomes, '\\d{4}(0[1-9]|1[0-2])')
"""


def shipments_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid shipments by ISO day, one row per shipment."""
    return _ingest(spark, data_dir, "tb_logistica")


SHIPMENTS_INGEST_SQL = """
SELECT DISTINCT * FROM tb_logistica
WHERE regexp_full_match(data, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(data, '%Y-%m-%d') IS NOT NULL
"""


def clickstream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid page views by zero-padded landing day, one row per event."""
    return _ingest(spark, data_dir, "tb_clickstream").select(
        "evento_id", "cliente_id", "pagina_acessada", "tempo_sessao", "event_ts", "year", "month", "day"
    )


CLICKSTREAM_INGEST_SQL = """
SELECT DISTINCT evento_id, cliente_id, pagina_acessada, tempo_sessao, event_ts, year,
       lpad(month, 2, '0') AS month, lpad(day, 2, '0') AS day
FROM tb_clickstream
WHERE regexp_full_match(year, '\\d{4}') AND regexp_full_match(month, '\\d{1,2}')
  AND regexp_full_match(day, '\\d{1,2}')
  AND try_strptime(year || '-' || lpad(month, 2, '0') || '-' || lpad(day, 2, '0'), '%Y-%m-%d') IS NOT NULL
"""


def raw_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales with valid keys, as received (repeats kept)."""
    return _ingest(spark, data_dir, "tb_vendas_raw")


RAW_SALES_INGEST_SQL = """
SELECT * FROM tb_vendas_raw
WHERE regexp_full_match(anomesdia, '\\d{8}') AND try_strptime(anomesdia, '%Y%m%d') IS NOT NULL
"""


def key_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed partition keys per source table and key column, with an example."""
    names = ("tb_pedidos", "tb_faturamento_cliente", "tb_logistica", "tb_clickstream", "tb_vendas_raw")
    return I.key_quality(dict(zip(names, tables(spark, data_dir, *names))))


def _quality_sql(table: str, column: str, value: str, ok: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS key_column, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE NOT coalesce({ok}, false)) AS n_invalid, "
        f"min({value}) FILTER (WHERE NOT coalesce({ok}, false)) AS example FROM {table}"
    )


_DAY_OK = "(regexp_full_match(anomesdia, '\\d{8}') AND try_strptime(anomesdia, '%Y%m%d') IS NOT NULL)"
KEY_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        _quality_sql("tb_pedidos", "anomesdia", "anomesdia", _DAY_OK),
        _quality_sql("tb_faturamento_cliente", "anomes", "anomes", "regexp_full_match(anomes, '\\d{4}(0[1-9]|1[0-2])')"),
        _quality_sql(
            "tb_logistica",
            "data",
            "data",
            "(regexp_full_match(data, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(data, '%Y-%m-%d') IS NOT NULL)",
        ),
        _quality_sql(
            "tb_clickstream",
            "year/month/day",
            "concat_ws('/', year, month, day)",
            "(regexp_full_match(year, '\\d{4}') AND regexp_full_match(month, '\\d{2}') AND regexp_full_match(day, '\\d{2}') "
            "AND try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') IS NOT NULL)",
        ),
        _quality_sql("tb_vendas_raw", "anomesdia", "anomesdia", _DAY_OK),
    ]
)


def billing_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current billing status per customer: months merged in ascending order.

    Each month of valid rows is upserted into the current table, written as a
    new snapshot folder; the newest month per customer wins. The month list is
    job metadata (one entry per month present).
    """
    (billing,) = tables(spark, data_dir, "tb_faturamento_cliente")
    good, _ = I.split_valid(billing, I.RULES["tb_faturamento_cliente"])
    rows = good.select("cliente_id", "anomes", "status_pagamento", "score_fraude")
    months = sorted(r.anomes for r in rows.select("anomes").distinct().collect())
    ws = workspace(spark, "billing_current")
    current = None
    for i, month in enumerate(months):
        merged = I.merge_latest(current, rows.where(F.col("anomes") == month), "cliente_id", "anomes")
        path = ws.path(f"snapshot_{i:04d}")
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        return spark.createDataFrame([], "cliente_id string, anomes string, status_pagamento string, score_fraude double")
    return current


# Newest valid month per customer; ties among restated rows go to the greatest
# status, then score.
BILLING_STATUS_CURRENT_SQL = """
SELECT cliente_id, anomes, status_pagamento, score_fraude FROM (
  SELECT *, row_number() OVER (PARTITION BY cliente_id
           ORDER BY anomes DESC, status_pagamento DESC NULLS LAST, score_fraude DESC NULLS LAST) AS rn
  FROM tb_faturamento_cliente WHERE regexp_full_match(anomes, '\\d{4}(0[1-9]|1[0-2])')
) WHERE rn = 1
"""
