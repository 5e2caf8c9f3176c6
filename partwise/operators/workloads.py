"""The relational workloads the framework ships, as DataFrame functions.

Each takes already-read source DataFrames and the window of target keys, and
returns the rows to load. Every source is pruned to the window with literal
partition filters (pushed to the Parquet scan), so a run reads only the days
it loads.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwise.functions.keys import valid_day_key, valid_iso_day, ymd_date
from partwise.operators.joins import skew_join, with_keys_of

# Output columns of the daily customer view, in table order.
CUSTOMER_VIEW_COLUMNS = (
    "pedido_id",
    "cliente_id",
    "valor_total",
    "status_pagamento",
    "transportadora",
    "status_entrega",
    "pagina_acessada",
    "anomesdia",
)


def _day_forms(day_keys: Sequence[str]) -> dict[str, list[str]]:
    """Key texts of each window day in every source's style."""
    keys = sorted(set(day_keys))
    return {
        "anomesdia": keys,
        "anomes": sorted({k[:6] for k in keys}),
        "data": [f"{k[:4]}-{k[4:6]}-{k[6:8]}" for k in keys],
        "year": sorted({k[:4] for k in keys}),
        "month": sorted({k[4:6] for k in keys}),
        "day": sorted({k[6:8] for k in keys}),
    }


def customer_view(
    orders: DataFrame,
    billing: DataFrame,
    shipments: DataFrame,
    clicks: DataFrame,
    day_keys: Sequence[str],
    how: str = "inner",
    skew_partitions: int | None = None,
    filter_clicks: bool = False,
) -> DataFrame:
    """Orders of each window day joined to that month's billing, that day's
    shipments and that day's clicks.

    Matching is on exact text: ``cliente_id`` and the billing month, ``pedido_id``
    and the ISO shipment day, ``cliente_id`` and the zero-padded click
    year/month/day. Nulls never match. Repeated rows multiply and nothing is
    deduplicated, as the load has always done. With ``how='left'`` an order
    without a match in a source keeps null columns for it.

    Clicks are the largest source and skewed by crawler-like customers, so the
    click join goes through :func:`skew_join`. With ``filter_clicks``, clicks of
    customers without an order that day are dropped where they are read. That takes
    another pass over the window's orders, which pays where clicks are too many to
    shuffle in seconds; the rows are the same.
    """
    forms = _day_forms(day_keys)
    o = (
        orders.where(F.col("anomesdia").isin(forms["anomesdia"]))
        .select("pedido_id", "cliente_id", "valor_total", "anomesdia")
        .withColumn("_month", F.substring("anomesdia", 1, 6))
        .withColumn(
            "_iso",
            F.concat_ws(
                "-",
                F.substring("anomesdia", 1, 4),
                F.substring("anomesdia", 5, 2),
                F.substring("anomesdia", 7, 2),
            ),
        )
        .withColumn("_y", F.substring("anomesdia", 1, 4))
        .withColumn("_m", F.substring("anomesdia", 5, 2))
        .withColumn("_d", F.substring("anomesdia", 7, 2))
    )
    b = billing.where(F.col("anomes").isin(forms["anomes"])).select(
        "cliente_id", F.col("anomes").alias("_month"), "status_pagamento"
    )
    s = shipments.where(F.col("data").isin(forms["data"])).select(
        "pedido_id", F.col("data").alias("_iso"), "transportadora", "status_entrega"
    )
    c = clicks.where(
        F.col("year").isin(forms["year"])
        & F.col("month").isin(forms["month"])
        & F.col("day").isin(forms["day"])
    ).select(
        "cliente_id",
        F.col("year").alias("_y"),
        F.col("month").alias("_m"),
        F.col("day").alias("_d"),
        "pagina_acessada",
        "evento_id",
    )
    joined = o.join(s, ["pedido_id", "_iso"], how).join(b, ["cliente_id", "_month"], how)
    click_keys = ["cliente_id", "_y", "_m", "_d"]
    joined = skew_join(
        joined,
        with_keys_of(c, o, click_keys) if filter_clicks else c,
        click_keys,
        how=how,
        salt_by=["evento_id", "pagina_acessada"],
        partitions=skew_partitions,
    )
    return joined.select(*CUSTOMER_VIEW_COLUMNS)


def shipped_orders(orders: DataFrame, shipments: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Every combination of an order of a window day with a shipment of that order on the same day."""
    forms = _day_forms(day_keys)
    days = shipments.where(F.col("data").isin(forms["data"])).withColumn("anomesdia", F.replace("data", F.lit("-"), F.lit("")))
    return orders.where(F.col("anomesdia").isin(forms["anomesdia"])).join(days, ["pedido_id", "anomesdia"])


def approved_sales(sales: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Distinct approved sale rows of each window day (sales consolidation).

    Status must be exactly ``APROVADA``; text is compared as stored. The
    distinct runs per day, as partial aggregation before the shuffle.
    """
    return (
        sales.where(F.col("anomesdia").isin(list(day_keys)) & (F.col("status") == "APROVADA"))
        .select("id_transacao", "id_cliente", "valor_venda", "categoria_produto", "anomesdia")
        .distinct()
    )


def copy_days(orders: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Rows of the given landing days, all columns, repeats kept."""
    return orders.where(F.col("anomesdia").isin(list(day_keys)))


def group_by_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns; nulls equal nulls."""
    return df.distinct()


def daily_order_totals(orders: DataFrame) -> DataFrame:
    """Distinct orders, distinct clients and revenue per valid landing day.

    Repeated order rows are exact copies, so one row per ``pedido_id`` is kept
    before aggregating; the dedup and the day aggregate both combine map-side.
    """
    once = (
        orders.where(valid_day_key("anomesdia"))
        .select("pedido_id", "cliente_id", "valor_total", "anomesdia")
        .dropDuplicates(["pedido_id", "anomesdia"])
    )
    return once.groupBy("anomesdia").agg(
        F.count("pedido_id").alias("n_orders"),
        F.count_distinct(F.upper(F.trim("cliente_id"))).alias("n_clients"),
        F.sum("valor_total").alias("revenue"),
    )


def shipment_coverage(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per order day: orders shipped that day, only later, or not at all."""
    o = (
        orders.where(valid_day_key("anomesdia"))
        .select("pedido_id", "anomesdia", F.to_date("anomesdia", "yyyyMMdd").alias("order_day"))
        .distinct()
    )
    s = (
        shipments.where(valid_iso_day("data"))
        .select("pedido_id", F.to_date("data", "yyyy-MM-dd").alias("ship_day"))
        .distinct()
    )
    per_order = (
        o.join(s, "pedido_id", "left")
        .groupBy("pedido_id", "anomesdia", "order_day")
        .agg(
            F.max(F.col("ship_day") == F.col("order_day")).alias("same"),
            F.min("ship_day").alias("first_day"),
        )
    )
    same = F.coalesce(F.col("same"), F.lit(False))
    # an order with a shipment dated before it landed is not one that was only shipped later
    later = F.coalesce(F.col("first_day") > F.col("order_day"), F.lit(False))
    return per_order.groupBy("anomesdia").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(same).alias("n_same_day"),
        F.count_if(~same & later).alias("n_later"),
        F.count_if(~same & ~later).alias("n_none"),
    )


def click_day(clicks: DataFrame) -> Column:
    """Landing day of a click row from its year/month/day text, or null."""
    return ymd_date("year", "month", "day", padded=False)


def hot_key_report(clicks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per landing day, customers holding at least ``min_share`` of its views."""
    views = (
        clicks.select("evento_id", "cliente_id", click_day(clicks).alias("day"))
        .where(F.col("day").isNotNull() & F.col("cliente_id").isNotNull())
        .dropDuplicates(["evento_id", "day", "cliente_id"])
    )
    per_customer = views.groupBy("day", "cliente_id").agg(F.count(F.lit(1)).alias("n_views"))
    per_day = per_customer.groupBy("day").agg(F.sum("n_views").alias("_total"))
    return (
        per_customer.join(per_day, "day")
        .withColumn("share", F.col("n_views") / F.col("_total"))
        .where(F.col("share") >= F.lit(min_share))
        .select("day", "cliente_id", "n_views", "share")
    )


def approx_daily_unique_visitors(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per landing day (HyperLogLog++).

    Each day's sketch is built map-side and merged after the shuffle, so no
    task ever holds a day's distinct ids.
    """
    return (
        clicks.select(click_day(clicks).alias("day"), F.upper(F.trim("cliente_id")).alias("c"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("c", rsd).alias("visitors"))
    )
