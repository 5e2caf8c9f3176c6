"""Key formatting, expansion and lag rules on hand-picked values."""

from __future__ import annotations

from pyspark.sql import functions as F

from partwise.functions import keys as K


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_partition_key_styles(spark):
    cases = [
        ("20240310", "anomes", "202403"),
        ("20240310", "mes", "03"),
        ("20240310", "data", "2024-03-10"),
        ("202403", "anomesdia", "20240301"),
        ("20240310235959", "data", "2024-03-10"),
        ("2024-3-1", "anomesdia", "20240301"),
        ("2024-03", "anomesdia", "2024-03"),
        ("20240230", "anomes", "20240230"),
        ("abc", "data", "abc"),
        ("", "anomesdia", ""),
    ]
    for value, style, want in cases:
        assert _one(spark, K.partition_key(F.lit(value), style)) == want, (value, style)


def test_expand_date_keys(spark):
    got = _one(spark, K.expand_date_keys(F.lit("2023/10/27"))).asDict()
    assert got == {"anomesdia": "20231027", "anomes": "202310", "data": "2023-10-27", "year": "2023", "month": "10", "day": "27"}
    got = _one(spark, K.expand_date_keys(F.lit("2023"))).asDict()
    assert got == {"anomesdia": "20230101", "anomes": "202301", "data": "2023-01-01", "year": "2023", "month": "01", "day": "01"}
    got = _one(spark, K.expand_date_keys(F.lit("books"))).asDict()
    assert set(got.values()) == {"books"}


def test_lag_key(spark):
    cases = [
        ("20240301", "anomesdia", 1, "20240229"),
        ("2024-01", "anomes", 1, "2023-12"),
        ("2024", "year", 2, "2022"),
        ("20240230", "anomesdia", 1, "20240230"),
        ("2024-03-01", "data", 1, "2024-02-29"),
        ("2024", "ano", 1, "2023"),
        ("x", "region", 1, "x"),
    ]
    for value, name, lag, want in cases:
        assert _one(spark, K.lag_key(F.lit(value), name, lag)) == want, (value, name)


def test_lag_composite_key(spark):
    cases = [
        ("year=2024/month=3/day=1", 1, "year=2024/month=02/day=29"),
        ("year=2024/month=01", 1, "year=2023/month=12"),
        ("YEAR=2024/Month=01/DAY=01", 1, "YEAR=2023/Month=12/DAY=31"),
        ("ano=2024/mes=1/dia=5", 1, "ano=2024/mes=1/dia=5"),
        ("year=2024/month=02/day=30", 1, "year=2024/month=02/day=30"),
    ]
    for spec, lag, want in cases:
        assert _one(spark, K.lag_composite_key(F.lit(spec), lag)) == want, spec


def test_validity_rules(spark):
    assert _one(spark, K.valid_day_key(F.lit("20240229")))
    assert not _one(spark, K.valid_day_key(F.lit("20230229")))
    assert not _one(spark, K.valid_day_key(F.lit("2024-01-15")))
    assert not _one(spark, K.valid_day_key(F.lit(None).cast("string")))
    assert _one(spark, K.valid_month_key(F.lit("202312")))
    assert not _one(spark, K.valid_month_key(F.lit("202313")))
    assert _one(spark, K.valid_iso_day(F.lit("2024-01-05")))
    assert not _one(spark, K.valid_iso_day(F.lit("05-01-2024")))
    assert _one(spark, K.spec_date(F.lit("ano=2024/mes=1/dia=5"))).isoformat() == "2024-01-05"
    assert _one(spark, K.spec_date(F.lit("anomes=202403"))).isoformat() == "2024-03-01"
    assert _one(spark, K.spec_date(F.lit("anomesdia=__HIVE_DEFAULT_PARTITION__"))) is None
