"""Validated ingest: write good rows to a partitioned table, quarantine the rest.

Each raw feed has a key rule (see :mod:`partwise.functions.keys`). Rows that
pass are written partitioned by their key; rows that fail go to a quarantine
folder with the reason, partitioned by ingest batch. Both writes replace only
what the batch produced (dynamic partition overwrite), so re-running a batch
changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.functions.keys import valid_day_key, valid_iso_day, valid_month_key, ymd_date
from partwise.operators.loads import Target, first_load, table_exists


@dataclass(frozen=True)
class IngestRule:
    """How one feed is validated, normalised and deduplicated."""

    keys: tuple[str, ...]
    valid: Callable[[], Column]
    reason: str
    dedup_on: tuple[str, ...] | None = None
    dedup_all: bool = False
    normalise: Callable[[DataFrame], DataFrame] | None = None


def _pad_clicks(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.lpad("month", 2, "0")).withColumn("day", F.lpad("day", 2, "0"))


# Rules per feed. Repeats of an order, shipment or click are exact copies, so
# one row per id is kept; billing keeps restated rows and drops only exact
# repeats; the raw sales feed is kept as received.
RULES: dict[str, IngestRule] = {
    "tb_pedidos": IngestRule(
        ("anomesdia",),
        lambda: valid_day_key("anomesdia") & F.col("pedido_id").isNotNull(),
        "anomesdia is not an 8-digit real date, or pedido_id is null",
        dedup_on=("pedido_id",),
    ),
    "tb_faturamento_cliente": IngestRule(
        ("anomes",),
        lambda: valid_month_key("anomes"),
        "anomes is not 6 digits yyyyMM with month 01-12",
        dedup_all=True,
    ),
    "tb_logistica": IngestRule(
        ("data",),
        lambda: valid_iso_day("data"),
        "data is not a real yyyy-MM-dd date",
        dedup_on=("entrega_id",),
    ),
    "tb_clickstream": IngestRule(
        ("year", "month", "day"),
        lambda: ymd_date("year", "month", "day", padded=False).isNotNull(),
        "year/month/day do not form a real date",
        dedup_on=("evento_id",),
        normalise=_pad_clicks,
    ),
    "tb_vendas_raw": IngestRule(
        ("anomesdia",),
        lambda: valid_day_key("anomesdia"),
        "anomesdia is not an 8-digit real date",
    ),
}


def split_valid(df: DataFrame, rule: IngestRule) -> tuple[DataFrame, DataFrame]:
    """(rows to load, rows to quarantine with ``reason``)."""
    flagged = df.withColumn("_ok", F.coalesce(rule.valid(), F.lit(False)))
    good = flagged.where(F.col("_ok")).drop("_ok")
    bad = flagged.where(~F.col("_ok")).drop("_ok").withColumn("reason", F.lit(rule.reason))
    if rule.normalise:
        good = rule.normalise(good)
    if rule.dedup_on:
        good = good.dropDuplicates(list(rule.dedup_on))
    elif rule.dedup_all:
        good = good.distinct()
    return good, bad


def ingest(
    spark: SparkSession,
    df: DataFrame,
    rule: IngestRule,
    target: Target,
    quarantine_path: str,
    batch: str,
) -> DataFrame:
    """Load one batch of a feed; returns the target table.

    A later batch adds what the partitions it touches do not hold yet, so neither
    a late row nor a batch that is delivered again replaces or repeats anything.
    """
    good, bad = split_valid(df, rule)
    if table_exists(spark, target.name):
        table = spark.table(target.name)
        good = good.select(*table.columns)
        # as many rows as there are partitions in the batch
        stored = table.join(F.broadcast(good.select(*target.keys).distinct()), list(target.keys), "left_semi").select(*table.columns)
        new = good.join(stored, list(rule.dedup_on), "left_anti").select(*table.columns) if rule.dedup_on else good.exceptAll(stored)
        new.hint("rebalance", *target.keys).write.insertInto(target.name)
    else:
        first_load(spark, good, target)
    (
        bad.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(quarantine_path)
    )
    return spark.table(target.name)


def key_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Per source table and key column: rows, invalid rows and the least invalid value."""
    checks: Sequence[tuple[str, str, Column, Column]] = [
        ("tb_pedidos", "anomesdia", F.col("anomesdia"), valid_day_key("anomesdia")),
        ("tb_faturamento_cliente", "anomes", F.col("anomes"), valid_month_key("anomes")),
        ("tb_logistica", "data", F.col("data"), valid_iso_day("data")),
        (
            "tb_clickstream",
            "year/month/day",
            F.concat_ws("/", "year", "month", "day"),
            ymd_date("year", "month", "day", padded=True).isNotNull(),
        ),
        ("tb_vendas_raw", "anomesdia", F.col("anomesdia"), valid_day_key("anomesdia")),
    ]
    parts = []
    for name, column, value, ok in checks:
        if name not in tables:
            continue
        bad = ~F.coalesce(ok, F.lit(False))
        parts.append(
            tables[name].agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(bad).alias("n_invalid"),
                F.min(F.when(bad, value)).alias("example"),
            ).select(F.lit(name).alias("table_name"), F.lit(column).alias("key_column"), "n_rows", "n_invalid", "example")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def newest_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order``.

    Ties on ``order`` are broken by the remaining columns, so the choice is
    deterministic and merging the same rows again changes nothing.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    rank = F.struct(F.col(order), *[F.col(c) for c in others])
    best = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in rows.columns if c != key]), rank).alias("_r"))
    return best.select(key, "_r.*").select(*rows.columns)


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str, order: str) -> DataFrame:
    """Upsert ``updates`` into ``current`` keeping the newest row per key."""
    merged = updates if current is None else current.unionByName(updates)
    return newest_per_key(merged, key, order)
