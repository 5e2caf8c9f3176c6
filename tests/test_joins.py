"""The salted join returns exactly what a plain join returns, hot keys included."""

from __future__ import annotations

from collections import Counter

from partwise.operators import joins
from partwise.operators.joins import hot_keys, skew_join, with_keys_of


def _data(spark):
    small = spark.createDataFrame(
        [("hot", 1, "o1"), ("hot", 1, "o2"), ("cold", 1, "o3"), ("none", 1, "o4"), (None, 1, "o5")],
        "c string, d int, order_id string",
    )
    big_rows = [("hot", 1, f"e{i}") for i in range(400)] + [("cold", 1, "e-c1"), ("cold", 1, "e-c2"), (None, 1, "e-n")]
    big = spark.createDataFrame(big_rows, "c string, d int, event string")
    return small, big


def test_hot_keys_are_bounded(spark):
    _, big = _data(spark)
    hot = hot_keys(big, ["c", "d"], partitions=8, min_rows=10).collect()
    assert [(r.c, r.d) for r in hot] == [("hot", 1)]
    assert hot[0]._salt_buckets >= 2


def test_salted_inner_and_left_equal_plain(spark):
    small, big = _data(spark)
    for how in ("inner", "left"):
        want = Counter(tuple(r) for r in small.join(big, ["c", "d"], how).select("c", "d", "order_id", "event").collect())
        got = Counter(
            tuple(r)
            for r in skew_join(small, big, ["c", "d"], how=how, salt_by=["event"], partitions=8, min_rows=10)
            .select("c", "d", "order_id", "event")
            .collect()
        )
        assert got == want, how


def test_rows_without_a_match_are_dropped_before_the_join(spark, monkeypatch):
    small, big = _data(spark)
    for bits in (joins.FILTER_BITS, 64):
        monkeypatch.setattr(joins, "FILTER_BITS", bits)
        more = big.union(spark.createDataFrame([(f"c{i}", 1, "no match") for i in range(500)], big.schema))
        kept = with_keys_of(more, small, ["c", "d"])
        assert kept.where("event <> 'no match'").count() == 402 and kept.columns == big.columns
        assert kept.where("event = 'no match'").count() < (5 if bits > 64 else 100)
    assert with_keys_of(big, small.where("false"), ["c", "d"]).count() == 0
