"""Equi-joins that stay balanced when one key holds a large share of the rows.

Click data has crawler-like customers: one customer on one day can hold a big
fraction of a day's views. A plain shuffle join sends that key to one task.
:func:`skew_join` finds such keys with a distributed count, spreads the big
side's rows of each hot key over several salt buckets, and replicates the
small side's matching rows once per bucket. Every other key joins normally.

The hot-key table is broadcast. Its size is bounded by construction: a key is
hot only when it alone holds more rows than an average shuffle partition, so
there are at most ``partitions`` hot keys.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

SALT = "_salt"
BUCKETS = "_salt_buckets"
#: Bits of the filter that drops rows without a match before a join.
FILTER_BITS = 1 << 26


def hot_keys(big: DataFrame, on: Sequence[str], partitions: int | None = None, min_rows: int = 10_000) -> DataFrame:
    """Keys of ``big`` holding more rows than one shuffle partition should.

    Returns ``on`` columns plus ``_salt_buckets``, the number of buckets the
    key's rows are spread over (about one partition's worth each). Null keys
    never match in an equi-join and are never hot. A key of up to ``min_rows``
    rows is not worth salting; the joined rows are the same either way.
    """
    spark = big.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = big.select(*on).where(_all_present(on))
    counts = keyed.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    # no more than `parts` keys can hold more than an average partition, so the largest ones are enough;
    # the total is observed while they are found, and both join sides reuse the result as a literal table
    seen = Observation()
    largest = counts.observe(seen, F.sum("_n").alias("total")).orderBy(F.desc("_n")).limit(parts).collect()
    per_task = max(math.ceil((seen.get.get("total") or 0) / max(parts, 1)), min_rows)
    hot = [(*r[:-1], math.ceil(r["_n"] / per_task)) for r in largest if r["_n"] > per_task]
    return spark.createDataFrame(hot, StructType([*keyed.schema.fields, StructField(BUCKETS, IntegerType())]))


def with_keys_of(big: DataFrame, small: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``big`` whose key may occur in ``small``, so that the rest is never shuffled.

    A Bloom filter with one hash: each key of ``small`` sets one of ``FILTER_BITS``
    bits, kept 64 to a row and broadcast, which is 16 MB at most however many keys
    there are. No row with a match is lost; rows without one may stay, more of them
    as the bits fill up. Null keys match nothing and are dropped.
    """
    cell = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS))
    bit = F.col("_cell").bitwiseAND(63).cast("int")
    words = (
        small.where(_all_present(on))
        .select(cell.alias("_cell"))
        .groupBy(F.shiftright("_cell", 6).alias("_word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    )
    marked = big.where(_all_present(on)).withColumn("_cell", cell)
    return marked.join(F.broadcast(words), F.shiftright("_cell", 6) == F.col("_word")).where(F.getbit("_bits", bit) == 1).select(*big.columns)


def skew_join(
    small: DataFrame,
    big: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
    partitions: int | None = None,
    min_rows: int = 10_000,
) -> DataFrame:
    """Join ``small`` to ``big`` on ``on`` with hot keys of ``big`` salted.

    ``how`` is ``inner`` or ``left`` (every ``small`` row kept). ``salt_by``
    names ``big`` columns hashed to pick a row's bucket (default: all of its
    columns); the hash is deterministic, so a retried task rebuilds the same
    buckets.

    An inner join is one join on the keys plus the salt (0 for cold keys).
    A left join splits into two: hot keys are joined inner (a hot key has
    rows in ``big`` by definition, so every ``small`` row with it has a match
    and the inner result equals the outer one), cold keys plainly.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = F.broadcast(hot_keys(big, on, partitions, min_rows))
    salt_cols = list(salt_by) if salt_by else [c for c in big.columns]
    small_t = small.join(hot, list(on), "left")
    big_t = big.join(hot, list(on), "left")

    hot_small = small_t.where(F.col(BUCKETS).isNotNull()).withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.col(BUCKETS) - 1))
    )
    hot_big = big_t.where(F.col(BUCKETS).isNotNull()).withColumn(
        SALT, F.pmod(F.xxhash64(*salt_cols), F.col(BUCKETS).cast("long")).cast("int")
    )
    if how == "inner":
        small_s = small_t.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(BUCKETS), F.lit(1)) - 1))
        ).drop(BUCKETS)
        big_s = big_t.withColumn(
            SALT,
            F.when(F.col(BUCKETS).isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*salt_cols), F.col(BUCKETS).cast("long")).cast("int")
            ),
        ).drop(BUCKETS)
        return small_s.join(big_s, [*on, SALT], "inner").drop(SALT)
    hot_part = hot_small.drop(BUCKETS).join(hot_big.drop(BUCKETS), [*on, SALT], "inner").drop(SALT)
    cold_part = (
        small_t.where(F.col(BUCKETS).isNull())
        .drop(BUCKETS)
        .join(big_t.where(F.col(BUCKETS).isNull()).drop(BUCKETS), list(on), how)
    )
    return hot_part.unionByName(cold_part)


def _all_present(cols) -> "Column":
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond
