"""The run manifest survives a write and read back with the run's facts."""

from __future__ import annotations

from pyspark.sql import functions as F

from partwise.jobs import loads
from partwise.sources import read_table


def test_manifest_round_trip(spark, small_dir):
    (row,) = loads.run_manifest(spark, small_dir).collect()
    assert (row.partitions_processed, row.success_count, row.failed_count) == (6, 6, 0)
    assert row.as_of == "2024-03-10" and row.lookback == "5"
    sources = dict(part.split("=", 1) for part in row.sources.split(";"))
    newest_order_day = read_table(spark, small_dir, "tb_pedidos").agg(F.max("anomesdia")).first()[0]
    assert sources["tb_pedidos"] == f"anomesdia={newest_order_day}"
    assert set(sources) == {"tb_pedidos", "tb_faturamento_cliente", "tb_logistica", "tb_clickstream"}
