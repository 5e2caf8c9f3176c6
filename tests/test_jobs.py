"""Jobs against rows made by the tests, written as input tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from partwise.functions.keys import valid_day_key, valid_month_key
from partwise.jobs import analytics, cycles, history, loads, readiness, streams
from partwise.operators.history import distinct_records
from partwise.operators.ingest import RULES, ingest
from partwise.operators.loads import Target
from partwise.operators.sqltemplate import to_markers
from partwise.plans.windows import job_window_plan
from partwise.session import unique_table_name
from partwise.sources.schemas import SCHEMAS

DAY = dt.datetime(2024, 3, 5, 10)


def put(spark, folder, name, rows, files=1):
    df = spark.createDataFrame(rows, SCHEMAS[name])
    df.repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return df


@pytest.mark.parametrize("job", [streams.clickstream_stream_ingest, streams.run_error_stream, streams.orders_stream_daily_totals])
def test_streams_take_a_file_or_a_folder_of_part_files(spark, small_dir, tmp_path, job):
    for name in ("tb_clickstream", "run_logs", "tb_pedidos"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    one, many = (sorted(map(str, job(spark, str(d)).withColumns({"revenue": F.round("revenue", 4)} if job is streams.orders_stream_daily_totals else {}).collect())) for d in (small_dir, tmp_path))
    assert one and one == many


def test_shipments_before_landing_are_not_later_ones(spark, tmp_path):
    days = {"a": ["2024-03-04", "2024-03-07"], "b": ["2024-03-06"], "c": ["2024-03-05", "2024-03-06"], "d": []}
    put(spark, tmp_path, "tb_pedidos", [(o, "c", 1.0, 1, DAY, "20240305") for o in days])
    put(spark, tmp_path, "tb_logistica", [(f"{o}{d}", o, "t", "s", d) for o, all_ in days.items() for d in all_])
    (row,) = analytics.shipment_coverage(spark, str(tmp_path)).collect()
    assert (row.n_orders, row.n_same_day, row.n_later, row.n_none) == (4, 1, 1, 2)


def test_manifests_a_microsecond_apart_are_two(spark):
    rows = [("e", 1, "p", (None, DAY.replace(microsecond=m), None), {"b": "1", "a": "2"}, (None,) * 4, (0, 0, 0, 0.0), ("q", [("d", "t", "x", "k", {"k": "v"}, 0)])) for m in (1, 2, 2)]
    assert distinct_records(spark.createDataFrame(rows, SCHEMAS["run_manifests"])).count() == 2


def test_a_line_break_is_no_part_of_a_key(spark):
    rows = spark.createDataFrame([("202401\n", "20240101\n"), ("202401", "20240101")], "m string, d string")
    assert [tuple(r) for r in rows.select(valid_month_key("m"), valid_day_key("d")).collect()] == [(False, False), (True, True)]


def test_bounds_unset_in_two_ways_make_no_window(spark):
    jobs = [(i, "j", "o", "db.t", "anomesdia", 0, False, 0, None, a, b, dt.date(2024, 3, 5), "by_value", "", []) for i, (a, b) in enumerate([(None, "190001"), (None, None), ("190001", "190001"), ("20240301", None)])]
    found = {r.job_id: r.mode for r in job_window_plan(spark.createDataFrame(jobs, SCHEMAS["job_specs"])).collect()}
    assert found == {0: "invalid", 1: "auto", 2: "auto", 3: "invalid"}


@pytest.mark.parametrize("name, row", [("tb_faturamento_cliente", ("c{}", "EM_DIA", 0.5, "202401")), ("tb_pedidos", ("p{}", "c", 1.0, 1, DAY, "20240305")), ("tb_vendas_raw", (7, "c{}", None, "k", "APROVADA", "20240305"))])
def test_a_second_batch_adds_only_what_is_new(spark, tmp_path, name, row):
    rows = [tuple(x.format(i) if isinstance(x, str) else x for x in row) for i in range(4)]
    target = Target(unique_table_name(name), str(tmp_path / "table"), RULES[name].keys)
    for batch in (rows[:3], rows[2:], rows):
        ingest(spark, spark.createDataFrame(batch, SCHEMAS[name]), RULES[name], target, str(tmp_path / "bad"), "b")
    assert spark.table(target.name).count() == 4


def test_placeholders_inside_longer_text():
    assert to_markers("a = '{data}' AND b LIKE '{anomes}%' AND c = {year} AND d = '{other}' AND e = 'it''s'") == (
        "a = :data AND b LIKE (:anomes || '%') AND c = :year AND d = '{other}' AND e = 'it''s'")


@pytest.fixture
def chained_jobs(spark, tmp_path):
    """A job, one that reads its target, one that reads itself, one with a wrong column, and one without its source."""
    raw, key = "raw_db.tb_pedidos", ["anomesdia"]
    sql = "SELECT pedido_id, anomesdia FROM {} WHERE anomesdia = '{{anomesdia}}'"

    def job(i, target, query, source):
        return (i, f"job{i}", None, target, "anomesdia", None, True, 1, None, None, None, dt.date(2024, 3, 6), "by_value", query, [(source, key, None)])

    put(spark, tmp_path, "load_jobs", [
        job(1, "sot.second", sql.format("sot.first"), "sot.first"), job(2, "sot.first", sql.format(raw), raw), job(3, "sot.loop", sql.format("sot.loop"), "sot.loop"),
        job(4, "sot.wrong", sql.format(raw).replace("pedido_id", "nothing"), raw), job(5, "sot.late", sql.format(raw), "raw_db.tb_logistica")])
    put(spark, tmp_path, "partition_listing", [(raw, f"anomesdia=2024030{d}", ["string"], DAY) for d in (5, 6)])
    put(spark, tmp_path, "tb_pedidos", [(f"p{i}", "c", 1.0, 1, DAY, "20240305") for i in range(3)])
    for name in ("tb_faturamento_cliente", "tb_logistica", "tb_clickstream", "tb_vendas_raw"):
        put(spark, tmp_path, name, [])
    return str(tmp_path)


def test_gated_loads_with_and_without_a_chain(spark, chained_jobs):
    def found(job):
        return {(r.job_id, r.partition_key[-1]): (r.verdict, r.status, r.n_rows) for r in job(spark, chained_jobs).collect()}

    blocked, failed = ("BLOCKED", None, None), ("APPROVED", "Failed", None)
    full, empty = ("APPROVED", "Success", 3), ("APPROVED", "Success", 0)
    want = {(2, "5"): full, (2, "6"): empty} | {(i, d): s for i, s in ((1, blocked), (3, blocked), (4, failed), (5, blocked)) for d in "56"}
    assert found(cycles.readiness_gated_load) == want
    assert found(cycles.daily_load_cycle) == want | {(1, "5"): full, (1, "6"): empty}


def test_calendar_is_by_value_first_and_stamped_later(spark, tmp_path):
    put(spark, tmp_path, "tb_pedidos", [("p", "c", 1.0, 1, DAY, d) for d in ("20240110", "20240215", "20240220", "20240231", "x")])
    rows = {r.data: r for r in loads.calendar_monthly_load(spark, str(tmp_path)).collect()}
    assert len(rows) == 31 + 29
    assert rows[dt.date(2024, 1, 3)].anomesdia == "20240103" and rows[dt.date(2024, 2, 3)].anomesdia == "20240220"
    one = rows[dt.date(2024, 2, 4)]
    assert (one.dia, one.semana_ano, one.dia_semana, one.nome_dia, one.trimestre, one.ano, one.mes) == (4, 5, 7, "Sunday", 1, 2024, 2)


def test_freshness_staleness_and_missing_loads(spark, tmp_path):
    spec = (1, "j", "o", "db.t", "anomesdia", 1, True, 2, None, None, None, dt.date(2024, 3, 6), "by_value", "", [("RAW_DB.a ", ["anomesdia"], 0), ("raw_db.b", ["anomes"], None)])
    put(spark, tmp_path, "job_specs", [spec])
    put(spark, tmp_path, "partition_listing", [("raw_db.a", f"anomesdia={d}", ["string"], DAY) for d in ("20240301", "20240303", "20240303")])
    result = ("e", 1, "20240304", "incremental", "Success", 1.0, None, None, None)
    put(spark, tmp_path, "run_partition_results", [result, ("e", 1, "20240305", "incremental", "Failed", 1.0, None, "load", "no")])
    put(spark, tmp_path, "run_manifests", [])
    fresh = {r.source_table: r for r in readiness.source_freshness(spark, str(tmp_path)).collect()}
    assert "20240303" in str(fresh["raw_db.a"]) and "20240301" not in str(fresh["raw_db.a"]) and None in tuple(fresh["raw_db.b"])
    stale = {r.source_table: r for r in readiness.stale_sources(spark, str(tmp_path)).collect()}
    assert 3 in tuple(stale["raw_db.a"])
    assert sorted(str(r) for r in history.missing_loads(spark, str(tmp_path)).collect()) == sorted(str(r) for r in history.missing_loads(spark, str(tmp_path)).where("partition_key in ('20240303', '20240305')").collect())


def test_every_gate_is_added_to_the_audit(spark, small_dir):
    folder = readiness.audit_folder(spark)
    before = spark.read.parquet(f"{folder}/verdicts").count() if readiness.readiness_gate(spark, small_dir).count() else 0
    n = readiness.readiness_gate(spark, small_dir).count()
    assert spark.read.parquet(f"{folder}/verdicts").count() == before + n


def test_approximate_visitors_are_close(spark, mid_dir):
    clicks = spark.read.parquet(f"{mid_dir}/tb_clickstream.parquet")
    day = F.try_to_date(F.concat_ws("-", "year", "month", "day"), "yyyy-M-d").alias("day")
    exact = clicks.groupBy(day).agg(F.count_distinct(F.upper(F.trim("cliente_id"))).alias("n")).where("day is not null")
    both = analytics.approx_daily_unique_visitors(spark, mid_dir).join(exact, "day", "full")
    assert both.where("visitors is null or n is null or abs(visitors - n) > 2 + 0.05 * n").count() == 0


def test_approximate_quantiles_lie_among_the_values(spark, tmp_path):
    put(spark, tmp_path, "job_specs", [(1, "j", "o", "db.T ", "anomesdia", 0, False, 0, None, None, None, dt.date(2024, 3, 6), "by_value", "", [])])
    put(spark, tmp_path, "run_partition_results", [(f"e{i}", 1, f"k{i}", "incremental", "Success", float(i), None, None, None) for i in range(1, 1001)])
    (row,) = analytics.approx_partition_time_quantiles(spark, str(tmp_path)).collect()
    found = sorted(v for v in tuple(row) if isinstance(v, float))
    assert [abs(v - w) <= 10 for v, w in zip(found, (500, 900, 990))] == [True] * 3


def test_tables_of_one_name_in_two_databases_stay_apart(spark, tmp_path):
    raw, key = "raw_db.tb_pedidos", ["anomesdia"]
    sql = "SELECT pedido_id, anomesdia FROM {} WHERE anomesdia = '{{anomesdia}}'"

    def job(i, target, query, source):
        return (i, f"job{i}", None, target, "anomesdia", None, False, None, None, None, None, dt.date(2024, 3, 5), "by_value", query, [(source, key, None)])

    put(spark, tmp_path, "load_jobs", [
        job(1, "a_db.t", sql.format(raw) + " AND pedido_id = 'p0'", raw), job(2, "b_db.t", sql.format(raw) + " AND pedido_id > 'p0'", raw),
        job(3, "c_db.a", sql.format("a_db.t"), "a_db.t"), job(4, "c_db.b", sql.format("b_db.t"), "b_db.t")])
    put(spark, tmp_path, "partition_listing", [(raw, "anomesdia=20240305", ["string"], DAY)])
    put(spark, tmp_path, "tb_pedidos", [(f"p{i}", "c", 1.0, 1, DAY, "20240305") for i in range(3)])
    for name in ("tb_faturamento_cliente", "tb_logistica", "tb_clickstream", "tb_vendas_raw"):
        put(spark, tmp_path, name, [])
    # the last two jobs read what the first two have loaded
    assert {r.job_id: r.n_rows for r in cycles.daily_load_cycle(spark, str(tmp_path)).collect()} == {1: 1, 2: 2, 3: 1, 4: 2}


def test_jobs_without_input_rows_return_empty_tables(spark, tmp_path):
    put(spark, tmp_path, "tb_pedidos", [])
    put(spark, tmp_path, "run_logs", [("db/t/logs/log_1.json", DAY, "INFO", "l", "fine", "m")])
    for job in (streams.run_error_stream, streams.orders_stream_daily_totals, loads.calendar_monthly_load):
        assert job(spark, str(tmp_path)).collect() == []
    assert "semana_ano" in loads.calendar_monthly_load(spark, str(tmp_path)).columns


def test_records_differ_by_null_and_the_text_null(spark):
    def record(value, params):
        source = ("db", "t", value, "k", {"anomesdia": value}, 0)
        return ("e", 1, "p", None, params, None, None, ("sql", [source]))

    rows = [record(None, {"a": "1", "b": None}), record("null", {"a": "1", "b": None}), record(None, {"b": None, "a": "1"}), record(None, {"a": "1", "b": "null"})]
    assert distinct_records(spark.createDataFrame(rows, SCHEMAS["run_manifests"])).count() == 3
