"""One row per customer and month over orders, billing, shipments and page views.

Each source is reduced to its own customers and months before the sources meet,
so an order is never multiplied by its shipments or by the customer's clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.functions.keys import key_date
from partwise.operators.loads import Target, create_table, write_partitions


def _by_month(rows: DataFrame, keys: tuple[str, ...], *columns: str) -> DataFrame:
    """Rows with a valid key and a customer, with ``anomes`` and the customer's plain id."""
    return rows.select(
        F.date_format(key_date(keys), "yyyyMM").alias("anomes"), F.upper(F.trim("cliente_id")).alias("cliente_id"), *columns
    ).where("anomes is not null and cliente_id is not null")


def customer_months(orders: DataFrame, billing: DataFrame, shipments: DataFrame, clicks: DataFrame) -> DataFrame:
    """Orders, revenue, shipped orders, page views and billing status of each customer and month.

    Months are those of the landing keys. Orders and page views count once for each
    id, in the first month and for the first customer that has it. Of several billing
    rows the first status in order of text is taken. The three reduced sources are
    stacked and added up, so a customer who is in one of them only is kept.
    """
    placed = _by_month(orders, ("anomesdia",), "pedido_id", "valor_total").groupBy("pedido_id").agg(
        F.min(F.struct("anomes", "cliente_id", "valor_total")).alias("o"))
    sent = shipments.select("pedido_id", F.lit(True).alias("sent")).distinct()
    placed = placed.join(sent, "pedido_id", "left").groupBy("o.anomes", "o.cliente_id").agg(
        F.count("*").alias("n_orders"), F.sum("o.valor_total").alias("revenue"), F.count("sent").alias("n_shipped"))
    seen = _by_month(clicks, ("year", "month", "day"), "evento_id").groupBy("evento_id").agg(F.min(F.struct("anomes", "cliente_id")).alias("c"))
    seen = seen.groupBy("c.anomes", "c.cliente_id").agg(F.count("*").alias("n_views"))
    billed = _by_month(billing, ("anomes",), "status_pagamento").groupBy("anomes", "cliente_id").agg(F.min("status_pagamento").alias("status_pagamento"))

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    every = placed.unionByName(seen, allowMissingColumns=True).unionByName(billed, allowMissingColumns=True)
    return every.groupBy("anomes", "cliente_id").agg(
        total("n_orders"), total("revenue"), total("n_shipped"), total("n_views"), F.max("status_pagamento").alias("status_pagamento"))


def load_customer_months(spark: SparkSession, view: DataFrame, target: Target) -> DataFrame:
    """Write the view into ``target``, replacing the months it has, and return the table."""
    create_table(spark, target, view.schema)
    write_partitions(spark, view, target)
    return spark.table(target.name).select(*view.columns)
