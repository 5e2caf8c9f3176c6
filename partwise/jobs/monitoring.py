"""Watch the feeds: late rows, drift between catalog and storage, odd volumes; and monthly sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partwise.functions.keys import DEFAULT_PARTITION, key_date, valid_day_key
from partwise.jobs.common import tables, workspace
from partwise.operators.alerts import partition_alerts
from partwise.operators.loads import first_load
from partwise.operators.readiness import normalize_name
from partwise.sources.catalog import table_storage

#: Partition columns of the daily and monthly sources.
SOURCE_KEYS = {
    "tb_pedidos": ("anomesdia",),
    "tb_faturamento_cliente": ("anomes",),
    "tb_logistica": ("data",),
    "tb_clickstream": ("year", "month", "day"),
    "tb_vendas_raw": ("anomesdia",),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by days between event and landing, with the share that has landed by then."""
    counts = []
    for name, row_id, event in (("tb_pedidos", "pedido_id", "criado_em"), ("tb_clickstream", "evento_id", "event_ts")):
        (rows,) = tables(spark, data_dir, name)
        delay = F.datediff(key_date(SOURCE_KEYS[name]), F.to_date(event)).alias("delay_days")
        once = rows.select(row_id, delay).where("delay_days is not null").groupBy(row_id).agg(F.min("delay_days").alias("delay_days"))
        counts.append(once.groupBy("delay_days").agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "delay_days", "n_rows"))
    # a row for each delay that occurs, so the windows are small
    table = Window.partitionBy("table_name")
    share = F.sum("n_rows").over(table.orderBy("delay_days")) / F.sum("n_rows").over(table)
    return _union(counts).withColumn("cum_share", share)


# Rows of two tables by landing delay, in plain SQL; both kinds of key are real dates.
ARRIVAL_DELAY_PROFILE_SQL = """
WITH rows AS (
  SELECT 'tb_pedidos' AS table_name, pedido_id AS id,
         date_diff('day', CAST(criado_em AS DATE), CAST(try_strptime(anomesdia, '%Y%m%d') AS DATE)) AS delay_days
  FROM tb_pedidos WHERE regexp_full_match(anomesdia, '\\d{8}')
  UNION ALL
  SELECT 'tb_clickstream', evento_id,
         date_diff('day', CAST(event_ts AS DATE), CAST(try_strptime(year || '-' || lpad(month, 2, '0') || '-' || lpad(day, 2, '0'), '%Y-%m-%d') AS DATE))
  FROM tb_clickstream
  WHERE regexp_full_match(year, '\\d{4}') AND regexp_full_match(month, '\\d{1,2}') AND regexp_full_match(day, '\\d{1,2}')
), once AS (
  SELECT table_name, id, min(delay_days) AS delay_days FROM rows WHERE delay_days IS NOT NULL GROUP BY 1, 2
), counts AS (SELECT table_name, delay_days, count(*) AS n_rows FROM once GROUP BY 1, 2)
SELECT table_name, delay_days, n_rows,
       sum(n_rows) OVER (PARTITION BY table_name ORDER BY delay_days) / sum(n_rows) OVER (PARTITION BY table_name) AS cum_share
FROM counts
"""


def catalog_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions that are registered but empty, and partitions with rows that nobody registered."""

    def part(name: str) -> Column:
        value = F.when(F.col(name) == "", None).otherwise(F.col(name))
        return F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit(DEFAULT_PARTITION)))

    stored = _union([
        tables(spark, data_dir, name)[0].groupBy(*keys).agg(F.count("*").alias("n_rows")).select(
            F.lit(f"raw_db.{name}").alias("table_name"), F.concat_ws("/", *map(part, keys)).alias("partition_spec"), "n_rows")
        for name, keys in SOURCE_KEYS.items()
    ]).groupBy("table_name", "partition_spec").agg(F.sum("n_rows").alias("n_rows"))
    (listing,) = tables(spark, data_dir, "partition_listing")
    listed = listing.select(normalize_name("table_name").alias("table_name"), "partition_spec").distinct()
    listed = listed.where(F.col("table_name").isin([f"raw_db.{name}" for name in SOURCE_KEYS])).withColumn("listed", F.lit(True))
    both = stored.join(listed, ["table_name", "partition_spec"], "full")
    problem = F.when(F.col("n_rows").isNull(), "EMPTY").when(F.col("listed").isNull(), "UNREGISTERED")
    return both.withColumn("problem", problem).where("problem is not null").select(
        "table_name", "partition_spec", "problem", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


_STORED_SPECS = " UNION ALL ".join(
    f"SELECT 'raw_db.{name}' AS table_name, "
    + " || '/' || ".join(f"'{k}=' || coalesce(nullif({k}, ''), '{DEFAULT_PARTITION}')" for k in keys)
    + f" AS partition_spec FROM {name}"
    for name, keys in SOURCE_KEYS.items()
)
# Partitions found on one side only, in plain SQL.
CATALOG_DRIFT_REPORT_SQL = f"""
WITH stored AS (SELECT table_name, partition_spec, count(*) AS n FROM ({_STORED_SPECS}) GROUP BY 1, 2),
listed AS (
  SELECT DISTINCT lower(trim(table_name)) AS table_name, partition_spec FROM partition_listing
  WHERE lower(trim(table_name)) IN ({", ".join(f"'raw_db.{name}'" for name in SOURCE_KEYS)}))
SELECT table_name, partition_spec, 'EMPTY' AS problem, 0 AS n_rows FROM listed ANTI JOIN stored USING (table_name, partition_spec)
UNION ALL
SELECT table_name, partition_spec, 'UNREGISTERED', n FROM stored ANTI JOIN listed USING (table_name, partition_spec)
"""


def partition_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each day of the daily sources against the median of the week before."""
    counts = _union([
        tables(spark, data_dir, name)[0].select(key_date(keys).alias("day")).where("day is not null").groupBy("day").agg(F.count("*").alias("n")).select(
            F.lit(name).alias("table_name"), "day", "n")
        for name, keys in SOURCE_KEYS.items() if name != "tb_faturamento_cliente"
    ])
    span = counts.groupBy("table_name").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    # a row for each table and calendar day
    week = F.sort_array(F.collect_list("n_rows").over(Window.partitionBy("table_name").orderBy("day").rowsBetween(-7, -1)))
    days = span.join(counts, ["table_name", "day"], "left").select("table_name", "day", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))
    days = days.withColumn("week", week).withColumn("typical", F.when(F.size("week") == 7, F.get("week", F.lit(3))))
    alert = F.when(2 * F.col("n_rows") < F.col("typical"), "LOW").when(F.col("n_rows") > 2 * F.col("typical"), "HIGH")
    return days.select("table_name", "day", "n_rows", "typical", alert.alias("alert"))


_DAYS = " UNION ALL ".join([
    *(f"SELECT '{name}' AS table_name, CAST(try_strptime(anomesdia, '%Y%m%d') AS DATE) AS day FROM {name} WHERE regexp_full_match(anomesdia, '\\d{{8}}')" for name in ("tb_pedidos", "tb_vendas_raw")),
    "SELECT 'tb_logistica', CAST(try_strptime(data, '%Y-%m-%d') AS DATE) FROM tb_logistica WHERE regexp_full_match(data, '\\d{4}-\\d{2}-\\d{2}')",
    "SELECT 'tb_clickstream', CAST(try_strptime(year || '-' || lpad(month, 2, '0') || '-' || lpad(day, 2, '0'), '%Y-%m-%d') AS DATE) FROM tb_clickstream "
    "WHERE regexp_full_match(year, '\\d{4}') AND regexp_full_match(month, '\\d{1,2}') AND regexp_full_match(day, '\\d{1,2}')",
])
# Daily row counts, their usual size and alerts, in plain SQL.
PARTITION_VOLUME_ALERTS_SQL = f"""
WITH counts AS (SELECT table_name, day, count(*) AS n FROM ({_DAYS}) WHERE day IS NOT NULL GROUP BY 1, 2),
span AS (SELECT table_name, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts GROUP BY 1),
days AS (SELECT table_name, day, coalesce(n, 0) AS n_rows FROM span LEFT JOIN counts USING (table_name, day)),
usual AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN CAST(median(n_rows) OVER w AS BIGINT) END AS typical FROM days
  WINDOW w AS (PARTITION BY table_name ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT table_name, day, n_rows, typical, CASE WHEN 2 * n_rows < typical THEN 'LOW' WHEN n_rows > 2 * typical THEN 'HIGH' END AS alert FROM usual
"""


def sales_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved sales by month and category, each sale once by its first landing."""
    (sales,) = tables(spark, data_dir, "tb_vendas_raw")

    @F.pandas_udf("string")
    def composed(text):
        return text.str.normalize("NFC")

    approved = sales.where((F.col("status") == "APROVADA") & valid_day_key("anomesdia"))
    # Spark has no function for composed accents, so each distinct category goes through Python once
    names = approved.select("categoria_produto").where("categoria_produto is not null").distinct().withColumn("categoria", F.lower(F.trim(composed("categoria_produto"))))
    rows = approved.join(names, "categoria_produto", "left")
    order = F.struct("anomesdia", -F.col("valor_venda"), F.col("categoria").isNull(), "categoria")
    once = rows.groupBy("id_transacao").agg(F.min_by(F.struct("anomesdia", "valor_venda", "categoria"), order).alias("s"))
    return once.groupBy(F.substring("s.anomesdia", 1, 6).alias("anomes"), F.col("s.categoria").alias("categoria")).agg(
        F.count("*").alias("n_sales"), F.sum("s.valor_venda").cast("decimal(22,2)").alias("revenue"))


# Monthly approved sales per category, in plain SQL.
SALES_CATEGORY_MONTHLY_SQL = """
WITH rows AS (
  SELECT id_transacao, valor_venda, anomesdia, lower(trim(nfc_normalize(categoria_produto), ' ')) AS categoria
  FROM tb_vendas_raw WHERE status = 'APROVADA' AND regexp_full_match(anomesdia, '\\d{8}') AND try_strptime(anomesdia, '%Y%m%d') IS NOT NULL
), once AS (
  SELECT *, row_number() OVER (PARTITION BY id_transacao ORDER BY anomesdia, valor_venda DESC, categoria NULLS LAST) AS n FROM rows)
SELECT substr(anomesdia, 1, 6) AS anomes, categoria, count(*) AS n_sales, sum(valor_venda) AS revenue FROM once WHERE n = 1 GROUP BY 1, 2
"""


def table_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes of each partition of the click table, loaded as received."""
    (clicks,) = tables(spark, data_dir, "tb_clickstream")
    target = workspace(spark, "table_storage").target("clicks_stored", SOURCE_KEYS["tb_clickstream"])
    first_load(spark, clicks, target)
    return table_storage(spark, target.name)


def owner_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed, blocked, missing and early partitions of every job for its owner, written as a table."""
    alerts = partition_alerts(*tables(spark, data_dir, "job_specs", "partition_listing", "run_partition_results"))
    return first_load(spark, alerts, workspace(spark, "owner_alerts").target("owner_alerts", ()))
