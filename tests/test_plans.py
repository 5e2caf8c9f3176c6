"""Plan checks: partition filters reach the scans, no Python runs per row."""

from __future__ import annotations

from partwise.operators.workloads import customer_view
from partwise.sources import read_table


def test_customer_view_prunes_sources_and_stays_in_the_jvm(spark, small_dir):
    names = ("tb_pedidos", "tb_faturamento_cliente", "tb_logistica", "tb_clickstream")
    orders, billing, ships, clicks = (read_table(spark, small_dir, n) for n in names)
    df = customer_view(orders, billing, ships, clicks, ["20240305", "20240306"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    for column in ("anomesdia", "anomes", "data", "year"):
        assert f"In({column}," in plan or f"EqualTo({column}," in plan, column
    assert "PushedFilters" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "pagina_acessada" in plan
