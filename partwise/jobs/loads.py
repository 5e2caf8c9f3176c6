"""Load jobs: customer view, sales consolidation, backfills and table upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.functions.keys import valid_day_key
from partwise.jobs.common import day_keys, tables, workspace
from partwise.operators import loads as L
from partwise.operators.journal import content_versions, journaled_load
from partwise.operators.readiness import newest_partitions
from partwise.operators.runs import JobSpec, SourceSpec, latest_key, run_load, save_run
from partwise.operators.sqltemplate import run_template
from partwise.operators.workloads import approved_sales, copy_days, customer_view, shipped_orders
from partwise.sources import read_table
from partwise.sources.catalog import catalog_partitions

# Window of the daily customer view: run date 2024-03-10, reprocessing the five
# days before it.
CUSTOMER_VIEW_AS_OF = dt.date(2024, 3, 10)

CUSTOMER_VIEW_TEXT = (
    "orders of day D joined to billing of D's month (cliente_id), shipments of D "
    "(pedido_id) and clicks of D (cliente_id); exact text matches, repeats multiply"
)

_VIEW_SOURCES = (
    SourceSpec("tb_pedidos", ("anomesdia",)),
    SourceSpec("tb_faturamento_cliente", ("anomes",)),
    SourceSpec("tb_logistica", ("data",)),
    SourceSpec("tb_clickstream", ("year", "month", "day")),
)


def _customer_view_sql(first: str, last: str, join: str = "JOIN") -> str:
    return f"""
WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS k
  FROM range(DATE '{first[:4]}-{first[4:6]}-{first[6:]}', DATE '{last[:4]}-{last[4:6]}-{last[6:]}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT o.pedido_id, o.cliente_id, o.valor_total, b.status_pagamento, l.transportadora,
       l.status_entrega, c.pagina_acessada, o.anomesdia
FROM tb_pedidos o
JOIN days ON o.anomesdia = days.k
{join} tb_logistica l
  ON l.pedido_id = o.pedido_id
 AND l.data = substr(o.anomesdia, 1, 4) || '-' || substr(o.anomesdia, 5, 2) || '-' || substr(o.anomesdia, 7, 2)
{join} tb_faturamento_cliente b
  ON b.cliente_id = o.cliente_id AND b.anomes = substr(o.anomesdia, 1, 6)
{join} tb_clickstream c
  ON c.cliente_id = o.cliente_id AND c.year = substr(o.anomesdia, 1, 4)
 AND c.month = substr(o.anomesdia, 5, 2) AND c.day = substr(o.anomesdia, 7, 2)
"""


# The daily customer view for 2024-03-05 to 2024-03-10, in plain SQL.
CUSTOMER_VIEW_LOAD_SQL = _customer_view_sql("20240305", "20240310")
# The same days with every order kept (left outer matches).
LEFT_JOIN_ENRICH_SQL = _customer_view_sql("20240305", "20240310", "LEFT JOIN")
# The customer view over the whole span, 2024-01-01 to 2024-03-31.
CUSTOMER_VIEW_BACKFILL_SQL = _customer_view_sql("20240101", "20240331")


def _view_job(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    label: str,
    latest: dict[str, dict[str, str] | None],
    start_key: str | None = None,
    end_key: str | None = None,
    filter_clicks: bool = False,
) -> tuple[str, str]:
    """Load the customer view for a window; returns the target's name and the run-history folder."""
    ws = workspace(spark, label)
    spec = JobSpec(
        name=label,
        target=ws.target(label, ("anomesdia",)),
        key_style="anomesdia",
        as_of=CUSTOMER_VIEW_AS_OF,
        reprocess=start_key is None,
        lookback=5 if start_key is None else 0,
        start_key=start_key,
        end_key=end_key,
        transform_text=CUSTOMER_VIEW_TEXT,
        sources=_VIEW_SOURCES,
    )
    outcome = run_load(spark, spec, lambda keys: customer_view(*(sources[s.table] for s in _VIEW_SOURCES), keys, filter_clicks=filter_clicks), latest)
    save_run(outcome, ws.path("history"))
    return spec.target.name, ws.path("history")


def _view_of_folder(spark: SparkSession, data_dir: str, label: str, **window: str) -> tuple[str, str]:
    """The view over plain files, whose newest keys only their rows can tell."""
    sources = {s.table: read_table(spark, data_dir, s.table) for s in _VIEW_SOURCES}
    return _view_job(spark, sources, label, {s.table: latest_key(sources[s.table], s.key_names) for s in _VIEW_SOURCES}, **window)


def customer_view_of_tables(spark: SparkSession, catalog: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Daily customer view over partitioned tables; returns the view and the manifest of the run.

    ``catalog`` gives the table for each of the four sources. Their newest partitions
    come from the catalog, and of their rows only those of the window are read. Clicks of
    customers who did not order are dropped before they are shuffled.
    """
    latest = newest_partitions(catalog_partitions(spark, catalog), {name: name for name in catalog})
    name, history = _view_job(spark, {s: spark.table(table) for s, table in catalog.items()}, "customer_view_tables", latest, filter_clicks=True)
    return spark.table(name), read_table(spark, history, "run_manifests")


def customer_view_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily customer view for run date 2024-03-10 with a five-day lookback.

    Creates the target on first run, replaces only the six window partitions,
    records per-partition results and a run manifest, and returns the table.
    """
    return spark.table(_view_of_folder(spark, data_dir, "customer_view")[0])


def left_join_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer view variant keeping every order of the window (left matches)."""
    orders, billing, ships, clicks = tables(
        spark, data_dir, "tb_pedidos", "tb_faturamento_cliente", "tb_logistica", "tb_clickstream"
    )
    return customer_view(orders, billing, ships, clicks, day_keys("20240305", "20240310"), how="left")


def customer_view_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer view rebuilt for every day of 2024-01-01 to 2024-03-31 in one backfill."""
    return spark.table(_view_of_folder(spark, data_dir, "customer_view_backfill", start_key="20240101", end_key="20240331")[0])


# Approved sales of 2024-03-05 to 2024-03-08, one row per distinct sale.
SALES_CONSOLIDATION_LOAD_SQL = """
SELECT DISTINCT id_transacao, id_cliente, valor_venda, categoria_produto, anomesdia
FROM tb_vendas_raw
WHERE anomesdia IN ('20240305', '20240306', '20240307', '20240308') AND status = 'APROVADA'
"""


def sales_consolidation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved sales, loaded D-2 with a three-day reprocessing window (run date 2024-03-10)."""
    (sales,) = tables(spark, data_dir, "tb_vendas_raw")
    ws = workspace(spark, "sales_consolidation")
    spec = JobSpec(
        name="sales_consolidation",
        target=ws.target("sales_consolidation", ("anomesdia",)),
        key_style="anomesdia",
        as_of=dt.date(2024, 3, 10),
        lag=2,
        reprocess=True,
        lookback=3,
        transform_text="distinct approved sale rows of the day",
        sources=(SourceSpec("tb_vendas_raw", ("anomesdia",)),),
    )
    outcome = run_load(spark, spec, lambda keys: approved_sales(sales, keys))
    save_run(outcome, ws.path("history"))
    return spark.table(spec.target.name)


def reload_shipped_orders(spark: SparkSession, orders: DataFrame, shipments: DataFrame, target: L.Target, journal: str) -> DataFrame:
    """Load orders with their shipments of the same day for 2024-01-01 to 2024-03-31, where a source has changed.

    Returns each day with its rows and whether it was reloaded, skipped, or failed.
    """
    keys = day_keys("20240101", "20240331")
    shipped = shipments.where(F.col("data").between("2024-01-01", "2024-03-31"))
    versions = content_versions([(orders, F.col("anomesdia")), (shipped, F.replace("data", F.lit("-"), F.lit("")))], keys)
    results = journaled_load(spark, target, keys, lambda ks: shipped_orders(orders, shipments, ks), journal, versions)
    action = F.when(F.col("mode") == "skipped", "SKIPPED").when(F.col("status") == "Success", "RELOADED").otherwise("FAILED")
    return results.select(F.col("partition").alias("anomesdia"), action.alias("action"), F.coalesce("rows_written", F.lit(0)).cast("long").alias("n_rows"))


# Per-key copy of January 2024 orders, with the rows each key holds afterwards.
BOUNDED_RANGE_BACKFILL_SQL = """
WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS k
  FROM range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) t(d)
)
SELECT days.k AS anomesdia, 'Success' AS status, count(o.pedido_id) AS n_rows
FROM days LEFT JOIN tb_pedidos o ON o.anomesdia = days.k
GROUP BY days.k
"""


def bounded_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 202401 to 20240131 (yyyyMM means day 1), one result per key."""
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    ws = workspace(spark, "range_backfill")
    spec = JobSpec(
        name="range_backfill",
        target=ws.target("range_backfill", ("anomesdia",)),
        key_style="anomesdia",
        as_of=dt.date(2024, 3, 10),
        start_key="202401",
        end_key="20240131",
        transform_text="rows of tb_pedidos landing on the key's day",
    )
    outcome = run_load(spark, spec, lambda keys: copy_days(orders, keys), journal=ws.path("journal"))
    save_run(outcome, ws.path("history"))
    return outcome.results.select(
        F.col("partition").alias("anomesdia"),
        "status",
        F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("n_rows"),
    )


# Every order row; an empty key reads back as null from a partitioned table.
FIRST_LOAD_SQL = """
SELECT pedido_id, cliente_id, valor_total, qtd_itens, criado_em, NULLIF(anomesdia, '') AS anomesdia
FROM tb_pedidos
"""


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table partitioned by anomesdia from every order row, by each row's key."""
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    target = workspace(spark, "first_load").target("orders_first_load", ("anomesdia",))
    return L.first_load(spark, orders, target)


# February 2024 orders only: the January load must leave nothing behind.
FULL_REFRESH_SQL = """
SELECT * FROM tb_pedidos WHERE anomesdia LIKE '202402%'
"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load January orders, then fully refresh the table with February orders."""
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    target = workspace(spark, "full_refresh").target("orders_refresh", ("anomesdia",))
    L.first_load(spark, orders.where(F.col("anomesdia").startswith("202401")), target)
    return L.full_refresh(spark, orders.where(F.col("anomesdia").startswith("202402")), target)


# Days 1-9 of March 2024, with day 5 replaced by day 10's rows stamped as day 5.
OVERWRITE_PARTITION_SQL = """
SELECT * FROM tb_pedidos
WHERE anomesdia IN ('20240301','20240302','20240303','20240304','20240306','20240307','20240308','20240309')
UNION ALL
SELECT pedido_id, cliente_id, valor_total, qtd_itens, criado_em, '20240305' AS anomesdia
FROM tb_pedidos WHERE anomesdia = '20240310'
"""


def overwrite_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 1-9 March, then replace partition 20240305 with 10 March's rows."""
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    target = workspace(spark, "overwrite_partition").target("orders_overwrite", ("anomesdia",))
    L.first_load(spark, orders.where(F.col("anomesdia").isin(day_keys("20240301", "20240309"))), target)
    return L.overwrite_partition(
        spark, orders.where(F.col("anomesdia") == "20240310"), target, {"anomesdia": "20240305"}
    )


# Days 1-10 of March 2024 except day 5.
CLEAR_PARTITION_SQL = """
SELECT * FROM tb_pedidos
WHERE anomesdia IN ('20240301','20240302','20240303','20240304','20240306','20240307','20240308','20240309','20240310')
"""


def clear_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 1-10 March, then clear partition 20240305 (it stays registered, empty)."""
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    target = workspace(spark, "clear_partition").target("orders_clear", ("anomesdia",))
    L.first_load(spark, orders.where(F.col("anomesdia").isin(day_keys("20240301", "20240310"))), target)
    L.clear_partition(spark, target, {"anomesdia": "20240305"})
    return spark.table(target.name)


# Every March 2024 order row.
REGISTER_PARTITIONS_SQL = """
SELECT * FROM tb_pedidos WHERE anomesdia IN (
  SELECT strftime(d, '%Y%m%d') FROM range(DATE '2024-03-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d))
"""


def register_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-attach stored partitions after the catalog entry is lost.

    March orders are loaded, the catalog entry is dropped (the files stay, the
    table being external), the table is declared again over the same folder
    and its partitions are registered from storage without rewriting data.
    """
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    target = workspace(spark, "register_partitions").target("orders_registered", ("anomesdia",))
    march = orders.where(F.col("anomesdia").isin(day_keys("20240301", "20240331")))
    L.first_load(spark, march, target)
    schema = spark.table(target.name).schema
    spark.sql(f"DROP TABLE {target.name}")
    L.create_table(spark, target, schema)
    L.register_partitions(spark, target)
    return spark.table(target.name)


# Orders of 6-10 March 2024 after both runs.
INCREMENTAL_LOAD_SQL = """
SELECT * FROM tb_pedidos
WHERE anomesdia IN ('20240306','20240307','20240308','20240309','20240310')
"""


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs of a daily copy job (lookback 2): 2024-03-08 creates, 2024-03-10 replaces."""
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    ws = workspace(spark, "incremental_load")
    target = ws.target("orders_incremental", ("anomesdia",))
    for as_of in (dt.date(2024, 3, 8), dt.date(2024, 3, 10)):
        spec = JobSpec(
            name="orders_incremental",
            target=target,
            key_style="anomesdia",
            as_of=as_of,
            reprocess=True,
            lookback=2,
            transform_text="rows of tb_pedidos landing on the key's day",
        )
        save_run(run_load(spark, spec, lambda keys: copy_days(orders, keys)), ws.path("history"))
    return spark.table(target.name)


# Every click row, keys as stored.
SCAN_PARTITIONED_SQL = "SELECT * FROM tb_clickstream"


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clicks partitioned by year/month/day and read them back as text keys."""
    (clicks,) = tables(spark, data_dir, "tb_clickstream")
    target = workspace(spark, "scan_partitioned").target("clicks_by_day", ("year", "month", "day"))
    L.first_load(spark, clicks, target)
    return spark.table(target.name).select(*clicks.columns)


# Order rows per day of 2024-01-01 to 2024-03-31, zero where none.
PARTITION_ROW_COUNT_SQL = """
WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS anomesdia
  FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
)
SELECT days.anomesdia, count(o.anomesdia) AS n_rows
FROM days LEFT JOIN tb_pedidos o ON o.anomesdia = days.anomesdia
GROUP BY days.anomesdia
"""


def partition_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per requested day key (every day of 2024-01-01 to 2024-03-31), zero if none."""
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    keys = day_keys("20240101", "20240331")
    requested = spark.createDataFrame([(k,) for k in keys], "anomesdia string")
    return L.partition_row_count(orders.where(F.col("anomesdia").isin(keys)), requested, "anomesdia")


# Distinct raw sales rows.
GROUP_BY_DEDUP_SQL = """
SELECT id_transacao, id_cliente, valor_venda, categoria_produto, status, anomesdia
FROM tb_vendas_raw GROUP BY 1, 2, 3, 4, 5, 6
"""


def group_by_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales with exact duplicate rows dropped."""
    (sales,) = tables(spark, data_dir, "tb_vendas_raw")
    return sales.distinct()


# Per client of 10 March 2024: orders, summed value and the key.
SQL_TRANSFORM_SQL = """
SELECT cliente_id, count(*) AS n_orders, sum(valor_total) AS total, '20240310' AS anomesdia
FROM tb_pedidos WHERE anomesdia = '20240310' GROUP BY cliente_id
"""

# Template of the user transform: one row per client of the bound day.
ORDERS_PER_CLIENT_TEMPLATE = """
SELECT cliente_id, count(*) AS n_orders, sum(valor_total) AS total, :anomesdia AS anomesdia
FROM tb_pedidos
WHERE anomesdia = :anomesdia
GROUP BY cliente_id
"""


def sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a user SQL template for key 20240310 with its date forms bound."""
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    return run_template(spark, ORDERS_PER_CLIENT_TEMPLATE, "20240310", {"tb_pedidos": orders})


# One row for each day of the target key's month.
CALENDAR_TEMPLATE = """
SELECT data, date_format(data, 'yyyyMMdd') AS anomesdia, day(data) AS dia, weekofyear(data) AS semana_ano,
       weekday(data) + 1 AS dia_semana, date_format(data, 'EEEE') AS nome_dia, quarter(data) AS trimestre,
       year(data) AS ano, month(data) AS mes
FROM (SELECT explode(sequence(trunc(to_date('{data}'), 'MM'), last_day(to_date('{data}')))) AS data)
"""


def calendar_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar month by month, for the months that have orders.

    The first run creates the table, each day in its own partition. Each later run
    replaces the partition of its target key, the month's last day with orders,
    with all days of that month.
    """
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    days = orders.where(valid_day_key("anomesdia")).groupBy(F.substring("anomesdia", 1, 6)).agg(F.max("anomesdia").alias("key"))
    target = workspace(spark, "calendar").target("calendar", ("anomesdia",))
    keys = sorted(r.key for r in days.collect())
    if not keys:  # an empty table still has the calendar's columns
        L.create_table(spark, target, run_template(spark, CALENDAR_TEMPLATE, "20240101").schema)
    for key in keys:
        month = run_template(spark, CALENDAR_TEMPLATE, key)
        if L.table_exists(spark, target.name):
            L.overwrite_partition(spark, month, target, {"anomesdia": key})
        else:
            L.first_load(spark, month, target)
    return spark.table(target.name).select("data", "anomesdia", "dia", "semana_ano", "dia_semana", "nome_dia", "trimestre", "ano", "mes")


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily customer view and return the manifest it recorded, read back.

    The manifest holds the run's parameters, transform text, target, counters
    and each declared source with its newest partition at run time; it is
    flattened here to one row with the sources as ``table=latest`` text.
    """
    _, history = _view_of_folder(spark, data_dir, "customer_view_manifest")
    sources = F.array_join(
        F.transform("lineage.upstream_sources", lambda s: F.concat(s["table"], F.lit("="), F.coalesce(_spec_text(s["partition_value"]), F.lit("")))), ";"
    )
    return read_table(spark, history, "run_manifests").select(
        "execution_id",
        F.col("product").alias("job_name"),
        F.col("artifacts.target_table").alias("target_table"),
        F.col("parameters")["as_of"].alias("as_of"),
        F.col("parameters")["lookback"].alias("lookback"),
        F.col("metrics.partitions_processed").alias("partitions_processed"),
        F.col("metrics.success_count").alias("success_count"),
        F.col("metrics.failed_count").alias("failed_count"),
        F.col("lineage.sql_applied").alias("transform_text"),
        sources.alias("sources"),
    )


def _spec_text(value: Column) -> Column:
    """Partition values as ``name=value`` parts joined by ``/``."""
    return F.array_join(F.transform(F.map_entries(value), lambda e: F.concat(e["key"], F.lit("="), e["value"])), "/")
