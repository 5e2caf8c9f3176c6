"""Analytics jobs over the raw feeds and the run results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.jobs.common import tables, workspace
from partwise.operators import workloads as W
from partwise.operators.customer_months import customer_months, load_customer_months


def daily_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders, clients and revenue per valid landing day."""
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    return W.daily_order_totals(orders)


_VALID_ORDERS = """
SELECT * FROM tb_pedidos
WHERE regexp_full_match(anomesdia, '\\d{8}') AND try_strptime(anomesdia, '%Y%m%d') IS NOT NULL
"""

DAILY_ORDER_TOTALS_SQL = f"""
SELECT anomesdia, count(*) AS n_orders, count(DISTINCT upper(trim(cliente_id))) AS n_clients,
       sum(valor_total) AS revenue
FROM (SELECT DISTINCT pedido_id, cliente_id, valor_total, anomesdia FROM ({_VALID_ORDERS}))
GROUP BY anomesdia
"""


def shipment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: orders shipped that day, only later, or never."""
    orders, ships = tables(spark, data_dir, "tb_pedidos", "tb_logistica")
    return W.shipment_coverage(orders, ships)


SHIPMENT_COVERAGE_SQL = f"""
WITH o AS (SELECT DISTINCT pedido_id, anomesdia, CAST(strptime(anomesdia, '%Y%m%d') AS DATE) AS d FROM ({_VALID_ORDERS})),
s AS (SELECT DISTINCT pedido_id, CAST(strptime(data, '%Y-%m-%d') AS DATE) AS sd FROM tb_logistica
      WHERE regexp_full_match(data, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime(data, '%Y-%m-%d') IS NOT NULL),
per AS (
  SELECT o.pedido_id, o.anomesdia,
         coalesce(bool_or(s.sd = o.d), false) AS same, coalesce(min(s.sd) > o.d, false) AS later
  FROM o LEFT JOIN s ON s.pedido_id = o.pedido_id
  GROUP BY o.pedido_id, o.anomesdia, o.d
)
SELECT anomesdia, count(*) AS n_orders,
       count(*) FILTER (WHERE same) AS n_same_day,
       count(*) FILTER (WHERE NOT same AND later) AS n_later,
       count(*) FILTER (WHERE NOT same AND NOT later) AS n_none
FROM per GROUP BY anomesdia
"""


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least one percent of a landing day's views."""
    (clicks,) = tables(spark, data_dir, "tb_clickstream")
    return W.hot_key_report(clicks)


_CLICK_DAY = """
CASE WHEN regexp_full_match(year, '\\d{4}') AND regexp_full_match(month, '\\d{1,2}') AND regexp_full_match(day, '\\d{1,2}')
     THEN CAST(try_strptime(year || '-' || lpad(month, 2, '0') || '-' || lpad(day, 2, '0'), '%Y-%m-%d') AS DATE) END
"""

HOT_KEY_REPORT_SQL = f"""
WITH v AS (
  SELECT DISTINCT evento_id, cliente_id, {_CLICK_DAY} AS day FROM tb_clickstream
),
c AS (SELECT day, cliente_id, count(*) AS n_views FROM v
      WHERE day IS NOT NULL AND cliente_id IS NOT NULL GROUP BY day, cliente_id),
t AS (SELECT day, sum(n_views) AS total FROM c GROUP BY day)
SELECT c.day, c.cliente_id, c.n_views, c.n_views / t.total AS share
FROM c JOIN t USING (day) WHERE c.n_views / t.total >= 0.01
"""


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per landing day (relative error about 1%)."""
    (clicks,) = tables(spark, data_dir, "tb_clickstream")
    return W.approx_daily_unique_visitors(clicks)


def approx_partition_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of per-partition load seconds per target table.

    ``percentile_approx`` keeps a bounded quantile sketch per target, merged
    after the shuffle, so a target with very many attempts costs no more
    memory than one with few. Accuracy 10,000 bounds the rank error to 0.01%.
    """
    results, jobs = tables(spark, data_dir, "run_partition_results", "job_specs")
    r = (
        results.distinct()
        .where(F.col("elapsed_sec").isNotNull() & F.col("partition").isNotNull())
        .join(jobs.select("job_id", F.lower(F.trim("target_table")).alias("target_table")), "job_id")
    )
    q = F.percentile_approx("elapsed_sec", [0.5, 0.9, 0.99], 10_000)
    return r.groupBy("target_table").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "target_table", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows for every month in which orders landed, ordered by day."""
    from partwise.functions.calendar import calendar_dimension as build
    from partwise.functions.keys import to_date_strict, valid_day_key

    (orders,) = tables(spark, data_dir, "tb_pedidos")
    days = orders.where(valid_day_key("anomesdia")).select(to_date_strict("anomesdia", "yyyyMMdd").alias("day"))
    return build(days)


# Each day of each month with valid order keys, with ISO week and weekday.
CALENDAR_DIMENSION_SQL = f"""
WITH m AS (
  SELECT DISTINCT date_trunc('month', strptime(anomesdia, '%Y%m%d')) AS s FROM ({_VALID_ORDERS})
),
d AS (
  SELECT unnest(generate_series(s, s + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d FROM m
)
SELECT d AS data, strftime(d, '%Y%m%d') AS anomesdia, day(d) AS dia, week(d) AS semana_ano,
       isodow(d) AS dia_semana, dayname(d) AS nome_dia, quarter(d) AS trimestre, year(d) AS ano, month(d) AS mes
FROM d
"""


def customer_month_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, shipments, page views and billing status by customer and month, in a table by month."""
    view = customer_months(*tables(spark, data_dir, "tb_pedidos", "tb_faturamento_cliente", "tb_logistica", "tb_clickstream"))
    return load_customer_months(spark, view, workspace(spark, "customer_months").target("customer_months", ("anomes",)))


# One row per customer and month, each source counted by itself, in plain SQL.
CUSTOMER_MONTH_VIEW_SQL = f"""
WITH o AS (
  SELECT pedido_id, min((substr(anomesdia, 1, 6), upper(trim(cliente_id, ' ')), valor_total)) AS r
  FROM ({_VALID_ORDERS}) WHERE cliente_id IS NOT NULL GROUP BY 1
), orders_by AS (
  SELECT r[1] AS anomes, r[2] AS cliente_id, count(*) AS n_orders, coalesce(sum(r[3]), 0) AS revenue,
         count(*) FILTER (WHERE pedido_id IN (SELECT pedido_id FROM tb_logistica)) AS n_shipped
  FROM o GROUP BY 1, 2
), v AS (
  SELECT evento_id, min((year || lpad(month, 2, '0'), upper(trim(cliente_id, ' ')))) AS r
  FROM tb_clickstream
  WHERE cliente_id IS NOT NULL AND regexp_full_match(year, '\\d{{4}}') AND regexp_full_match(month, '\\d{{1,2}}')
    AND regexp_full_match(day, '\\d{{1,2}}') AND try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1
), views_by AS (SELECT r[1] AS anomes, r[2] AS cliente_id, count(*) AS n_views FROM v GROUP BY 1, 2),
billed AS (
  SELECT anomes, upper(trim(cliente_id, ' ')) AS cliente_id, min(status_pagamento) AS status_pagamento
  FROM tb_faturamento_cliente WHERE cliente_id IS NOT NULL AND regexp_full_match(anomes, '\\d{{4}}(0[1-9]|1[0-2])') GROUP BY 1, 2
)
SELECT anomes, cliente_id, coalesce(n_orders, 0) AS n_orders, coalesce(revenue, 0) AS revenue,
       coalesce(n_shipped, 0) AS n_shipped, coalesce(n_views, 0) AS n_views, status_pagamento
FROM orders_by FULL JOIN views_by USING (anomes, cliente_id) FULL JOIN billed USING (anomes, cliente_id)
"""
