"""Key-format jobs: reformat, expand and lag the partition keys found in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.functions import keys as K
from partwise.jobs.common import tables

# The five single-column key styles.
STYLES = ("anomesdia", "anomes", "data", "ano", "mes")


def partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order key text formatted in each of the five styles."""
    (orders,) = tables(spark, data_dir, "tb_pedidos")
    values = orders.select(F.col("anomesdia").alias("value")).distinct()
    return values.select(
        "value", F.explode(F.array(*[F.lit(s) for s in STYLES])).alias("style")
    ).select("value", "style", K.partition_key("value", F.col("style")).alias("formatted"))


# The same rule in plain SQL: parse, then format per style; failures pass through.
PARTITION_KEY_SQL = """
WITH v AS (SELECT DISTINCT anomesdia AS value FROM tb_pedidos),
p AS (
  SELECT value,
    CASE WHEN value LIKE '%-%' THEN
           CASE WHEN regexp_full_match(value, '\\d{4}-\\d{1,2}-\\d{1,2}')
                THEN try_strptime(value, '%Y-%m-%d') END
         WHEN length(value) = 6 THEN
           CASE WHEN regexp_full_match(value, '\\d{6}') THEN try_strptime(value, '%Y%m') END
         ELSE CASE WHEN regexp_full_match(substr(value, 1, 8), '\\d{8}')
                   THEN try_strptime(substr(value, 1, 8), '%Y%m%d') END
    END AS d
  FROM v
),
s AS (SELECT unnest(['anomesdia', 'anomes', 'data', 'ano', 'mes']) AS style)
SELECT value, style,
  CASE WHEN d IS NULL THEN value
       WHEN style = 'anomesdia' THEN strftime(d, '%Y%m%d')
       WHEN style = 'anomes' THEN strftime(d, '%Y%m')
       WHEN style = 'data' THEN strftime(d, '%Y-%m-%d')
       WHEN style = 'ano' THEN strftime(d, '%Y')
       ELSE strftime(d, '%m') END AS formatted
FROM p, s
"""


def expand_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six date forms of every distinct order and shipment key text."""
    orders, ships = tables(spark, data_dir, "tb_pedidos", "tb_logistica")
    values = (
        orders.select(F.col("anomesdia").alias("value"))
        .union(ships.select(F.col("data").alias("value")))
        .distinct()
    )
    return values.select("value", K.expand_date_keys("value").alias("f")).select("value", "f.*")


# Digits only; 8, 6 or 4 of them read as a date, else the input everywhere.
EXPAND_DATE_KEYS_SQL = """
WITH v AS (
  SELECT anomesdia AS value FROM tb_pedidos UNION SELECT data FROM tb_logistica
),
g AS (SELECT value, regexp_replace(value, '[^0-9]', '', 'g') AS dg FROM v),
p AS (
  SELECT value,
    CASE length(dg) WHEN 8 THEN try_strptime(dg, '%Y%m%d')
                    WHEN 6 THEN try_strptime(dg, '%Y%m')
                    WHEN 4 THEN try_strptime(dg, '%Y') END AS d
  FROM g
)
SELECT value,
  coalesce(strftime(d, '%Y%m%d'), value) AS anomesdia,
  coalesce(strftime(d, '%Y%m'), value) AS anomes,
  coalesce(strftime(d, '%Y-%m-%d'), value) AS data,
  coalesce(strftime(d, '%Y'), value) AS year,
  coalesce(strftime(d, '%m'), value) AS month,
  coalesce(strftime(d, '%d'), value) AS day
FROM p
"""


def lag_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-key partition specs of the catalog listing, moved back one unit."""
    (listing,) = tables(spark, data_dir, "partition_listing")
    specs = listing.select("partition_spec").distinct().where(~F.col("partition_spec").contains("/"))
    parts = specs.withColumn("_p", F.get(K.spec_parts("partition_spec"), 0))
    return parts.select(
        "partition_spec",
        F.col("_p.name").alias("key_name"),
        F.col("_p.value").alias("value"),
        K.lag_key(F.col("_p.value"), F.col("_p.name"), 1).alias("lagged_value"),
    )


def lag_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-part partition specs of the catalog listing, moved back one finest unit."""
    (listing,) = tables(spark, data_dir, "partition_listing")
    specs = listing.select("partition_spec").distinct().where(F.col("partition_spec").contains("/"))
    return specs.select("partition_spec", K.lag_composite_key("partition_spec", 1).alias("lagged_spec"))
