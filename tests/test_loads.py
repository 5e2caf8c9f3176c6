"""Load invariants: reruns change nothing, other partitions stay, failures keep old rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from partwise.operators import loads as L
from partwise.operators.history import latest_manifest, lineage_edges, run_summary
from partwise.operators.runs import JobSpec, SourceSpec, latest_key, resume_load, run_load, save_run
from partwise.session import unique_table_name
from partwise.sources import read_table

SCHEMA = "id string, v int, k string"


def _target(keys=("k",)):
    folder = tempfile.mkdtemp(prefix="partwise-load-")
    return L.Target(unique_table_name("t"), os.path.join(folder, "table"), keys)


def _rows(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_first_load_routes_by_value_and_refuses_existing(spark):
    t = _target()
    L.first_load(spark, _df(spark, [("a", 1, "1"), ("b", 2, "2"), ("c", 3, "2"), ("d", 4, "")]), t)
    assert _rows(spark, t.name) == [("a", 1, "1"), ("b", 2, "2"), ("c", 3, "2"), ("d", 4, None)]
    with pytest.raises(L.TableExistsError):
        L.first_load(spark, _df(spark, [("e", 5, "3")]), t)


def test_overwrite_partition_touches_only_its_key(spark):
    t = _target()
    L.first_load(spark, _df(spark, [("a", 1, "1"), ("b", 2, "2"), ("c", 3, "3")]), t)
    L.overwrite_partition(spark, _df(spark, [("x", 9, "7"), ("y", 8, "1")]), t, {"k": "2"})
    assert _rows(spark, t.name) == [("a", 1, "1"), ("c", 3, "3"), ("x", 9, "2"), ("y", 8, "2")]


def test_failed_query_keeps_old_rows(spark):
    t = _target()
    L.first_load(spark, _df(spark, [("a", 1, "1"), ("b", 2, "2")]), t)
    failing = _df(spark, [("z", 0, "2")]).withColumn("v", F.raise_error(F.lit("boom")).cast("int"))
    with pytest.raises(Exception):
        L.overwrite_partition(spark, failing, t, {"k": "2"})
    assert _rows(spark, t.name) == [("a", 1, "1"), ("b", 2, "2")]


def test_clear_partition_keeps_it_registered_and_checks_spec(spark):
    t = _target()
    L.first_load(spark, _df(spark, [("a", 1, "1"), ("b", 2, "2")]), t)
    with pytest.raises(ValueError):
        L.clear_partition(spark, t, {"x": "2"})
    assert _rows(spark, t.name) == [("a", 1, "1"), ("b", 2, "2")]
    L.clear_partition(spark, t, {"k": "2"})
    assert _rows(spark, t.name) == [("a", 1, "1")]
    listed = {r[0] for r in spark.sql(f"SHOW PARTITIONS {t.name}").collect()}
    assert "k=2" in listed


def test_full_refresh_leaves_no_old_partition(spark):
    t = _target()
    L.first_load(spark, _df(spark, [("a", 1, "1"), ("b", 2, "2")]), t)
    L.full_refresh(spark, _df(spark, [("c", 3, "3")]), t)
    assert _rows(spark, t.name) == [("c", 3, "3")]
    assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {t.name}").collect()} == {"k=3"}


def test_register_partitions_after_catalog_loss(spark):
    t = _target()
    L.first_load(spark, _df(spark, [("a", 1, "1"), ("b", 2, "2")]), t)
    schema = spark.table(t.name).schema
    spark.sql(f"DROP TABLE {t.name}")
    L.create_table(spark, t, schema)
    assert _rows(spark, t.name) == [("a", 1, "1"), ("b", 2, "2")]


def _copy_job(t, as_of, **kw):
    return JobSpec(name="copy", target=t, key_style="anomesdia", as_of=as_of, reprocess=True, lookback=2, **kw)


def test_window_load_is_idempotent_and_empties_window_keys(spark):
    source = spark.createDataFrame(
        [(f"p{d}{i}", i, f"2024030{d}") for d in range(1, 9) for i in range(2)] + [("late", 5, "20240308")],
        "id string, v int, anomesdia string",
    )
    t = _target(("anomesdia",))

    def transform(keys):
        return source.where(F.col("anomesdia").isin(list(keys)))

    first = run_load(spark, _copy_job(t, dt.date(2024, 3, 7)), transform)
    assert {r.mode for r in first.results.collect()} == {"first_load"}
    before = _rows(spark, t.name)
    again = run_load(spark, _copy_job(t, dt.date(2024, 3, 7)), transform)
    assert {(r.partition, r.mode, r.status) for r in again.results.collect()} == {
        ("20240305", "incremental", "Success"),
        ("20240306", "incremental", "Success"),
        ("20240307", "incremental", "Success"),
    }
    assert _rows(spark, t.name) == before

    shrunk = source.where(F.col("anomesdia") != "20240306")
    run_load(spark, _copy_job(t, dt.date(2024, 3, 8)), lambda keys: shrunk.where(F.col("anomesdia").isin(list(keys))))
    keys = {r[2] for r in _rows(spark, t.name)}
    assert keys == {"20240305", "20240307", "20240308"}
    assert len([r for r in _rows(spark, t.name) if r[2] == "20240308"]) == 3


def test_backfill_isolates_a_failing_partition(spark):
    t = _target(("anomesdia",))
    L.first_load(
        spark, spark.createDataFrame([("old", 1, "20240102")], "id string, v int, anomesdia string"), t
    )

    def transform(keys):
        df = spark.createDataFrame(
            [(f"n{k}", 1, k) for k in ["20240101", "20240102", "20240103"]], "id string, v int, anomesdia string"
        ).where(F.col("anomesdia").isin(list(keys)))
        return df.withColumn(
            "v", F.when(F.col("anomesdia") == "20240102", F.raise_error(F.lit("bad day"))).otherwise(F.col("v")).cast("int")
        )

    results = {r.partition: r for r in L.load_partitions(spark, t, ["20240101", "20240102", "20240103"], transform).collect()}
    assert results["20240102"].status == "Failed" and "bad day" in results["20240102"].error_message
    assert results["20240101"].status == "Success" and results["20240103"].status == "Success"
    assert _rows(spark, t.name) == [("n20240101", 1, "20240101"), ("n20240103", 1, "20240103"), ("old", 1, "20240102")]


def test_partition_row_count_reports_zero(spark):
    table = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "9")], "id string, k string")
    keys = spark.createDataFrame([("1",), ("2",)], "k string")
    got = {tuple(r) for r in L.partition_row_count(table, keys, "k").collect()}
    assert got == {("1", 2), ("2", 0)}


def _days(spark, *days):
    return spark.createDataFrame([(f"p{d}", 1, d) for d in days], "id string, v int, anomesdia string")


def test_reload_without_rows_empties_the_window(spark):
    t = _target(("anomesdia",))
    rows = _days(spark, "20240304", "20240305", "20240306", "20240307")
    run_load(spark, _copy_job(t, dt.date(2024, 3, 7)), lambda keys: rows)
    empty = run_load(spark, _copy_job(t, dt.date(2024, 3, 7)), lambda keys: rows.where("v > 1"))
    assert {(r.status, r.rows_written) for r in empty.results.collect()} == {("Success", 0)}
    assert _rows(spark, t.name) == []
    L.load_partitions(spark, t, ["20240304"], lambda keys: rows)
    L.overwrite_partition(spark, rows.where("v > 1"), t, {"anomesdia": "20240304"})
    assert _rows(spark, t.name) == []


def test_first_load_isolates_a_failing_day(spark):
    t = _target(("anomesdia",))
    days = ["20240101", "20240102", "20240103"]
    bad = F.when(F.col("anomesdia") == "20240102", F.raise_error(F.lit("x" * 3000)).cast("int")).otherwise(F.col("v"))
    results = {r.partition: r for r in L.load_partitions(spark, t, days, lambda keys: _days(spark, *keys).withColumn("v", bad)).collect()}
    assert {k: r.status for k, r in results.items()} == {days[0]: "Success", days[1]: "Failed", days[2]: "Success"}
    assert "x" * 3000 in results[days[1]].error_message
    assert [r[2] for r in _rows(spark, t.name)] == [days[0], days[2]]


def test_load_after_a_lost_catalog_entry_keeps_stored_partitions(spark):
    t = _target(("anomesdia",))
    L.load_partitions(spark, t, ["20240101", "20240102"], lambda keys: _days(spark, *keys))
    spark.sql(f"DROP TABLE {t.name}")
    L.load_partitions(spark, t, ["20240103"], lambda keys: _days(spark, *keys))
    assert [r[2] for r in _rows(spark, t.name)] == ["20240101", "20240102", "20240103"]


def test_failed_refresh_keeps_the_table(spark):
    t = _target()
    L.first_load(spark, _df(spark, [("a", 1, "1")]), t)
    with pytest.raises(Exception):
        L.full_refresh(spark, _df(spark, [("b", 2, "2")]).withColumn("v", F.raise_error(F.lit("no")).cast("int")), t)
    assert _rows(spark, t.name) == [("a", 1, "1")]


@pytest.mark.parametrize("step", ["clear_partition", "create_table"])
def test_stopped_refresh_is_completed_by_the_next(spark, monkeypatch, step):
    t = _target()
    L.first_load(spark, _df(spark, [("a", 1, "1"), ("b", 2, "2"), ("n", 0, None), ("s", 0, "a/b c")]), t)
    new = _df(spark, [("c", 3, "2"), ("d", 4, "3")])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(L, step, stop)
        L.full_refresh(spark, new, t)
    if step == "clear_partition":
        assert _rows(spark, t.name)[:2] == [("a", 1, "1"), ("c", 3, "2")]
    L.full_refresh(spark, new, t)
    assert _rows(spark, t.name) == [("c", 3, "2"), ("d", 4, "3")]
    assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {t.name}").collect()} == {"k=2", "k=3"}


def test_refresh_from_the_table_itself_with_other_columns(spark):
    t = _target()
    L.first_load(spark, _df(spark, [("a", 1, "1"), ("b", 2, "2"), ("n", 0, None)]), t)
    L.full_refresh(spark, spark.table(t.name).where("k is null or k = '2'").select("k", F.col("v").cast("string").alias("w")), t)
    assert sorted(map(tuple, spark.table(t.name).collect())) == [("0", None), ("2", "2")]
    L.full_refresh(spark, spark.table(t.name).where("false"), t)
    assert spark.table(t.name).count() == 0 and spark.sql(f"SHOW PARTITIONS {t.name}").count() == 0


def test_restart_keeps_finished_files_and_lists_every_day(spark):
    t = _target(("anomesdia",))
    days = [f"202401{d:02d}" for d in range(1, 8)]
    done = L.load_partitions(spark, t, days[:3], lambda keys: _days(spark, *keys))
    files = {d: sorted(os.listdir(f"{t.location}/anomesdia={d}")) for d in days[:3]}
    _days(spark, days[3]).drop("anomesdia").write.mode("append").parquet(f"{t.location}/anomesdia={days[3]}")
    spark.sql(f"DROP TABLE {t.name}")
    spec = JobSpec(name="copy", target=t, key_style="anomesdia", as_of=dt.date(2024, 2, 1), start_key=days[0], end_key=days[-1])
    outcome = resume_load(spark, spec, lambda keys: _days(spark, *keys), done)
    assert sorted(r.partition for r in outcome.results.collect()) == days
    assert _rows(spark, t.name) == [(f"p{d}", 1, d) for d in days]
    assert files == {d: sorted(os.listdir(f"{t.location}/anomesdia={d}")) for d in days[:3]}


def test_history_of_good_failed_and_blocked_runs(spark, tmp_path):
    history = str(tmp_path / "history")
    good, broken, blocked = (_target(("anomesdia",)) for _ in range(3))
    source = SourceSpec("raw_db.feed", ("anomesdia",), 1)
    for job_id, (t, missing, approved) in enumerate([(good, False, True), (broken, True, True), (blocked, False, False)]):
        spec = _copy_job(t, dt.date(2024, 3, 7), job_id=job_id, sources=(source,))
        outcome = run_load(
            spark, spec, lambda keys: _days(spark, *keys).select("no_such_column") if missing else _days(spark, *keys),
            {"raw_db.feed": {"anomesdia": "20240306"}}, approved=approved, keys=["20240306", "20240307"])
        save_run(outcome, history)
    assert not L.table_exists(spark, blocked.name) and not os.path.exists(blocked.location)
    results, manifests = (read_table(spark, history, n) for n in ("run_partition_results", "run_manifests"))
    found = {r.job_id: (r.n_success, r.n_failed) for r in run_summary(results).collect()}
    assert found == {0: (2, 0), 1: (0, 2), 2: (0, 0)}
    seconds = results.where("job_id = 0").agg(F.sum("elapsed_sec")).first()[0]
    whole = {r.job_id: r for r in manifests.collect()}
    assert seconds <= whole[0].metrics.total_duration_sec + 0.01
    assert "CREATE TABLE" in whole[0].artifacts.original_ddl and whole[2].artifacts.original_ddl is None
    assert {r.target_table: r.n_sources for r in latest_manifest(manifests).collect()} == {f"default.{t.name}": 1 for t in (good, broken, blocked)}
    edges = lineage_edges(manifests).collect()
    assert {(e.source_table, e.partition_value, e.defasagem) for e in edges} == {("raw_db.feed", "anomesdia=20240306", 1)}


def test_newest_key_ignores_malformed_ones(spark):
    rows = spark.createDataFrame([("20240131", "2024", "3", "7"), ("20241301", "2024", "12", "40"), ("2024-09-01", "2024", "02", "10"), (None, None, None, None)], "anomesdia string, year string, month string, day string")
    assert latest_key(rows, ["anomesdia"]) == {"anomesdia": "20240131"}
    assert latest_key(rows, ["year", "month", "day"]) == {"year": "2024", "month": "3", "day": "7"}
    assert latest_key(rows.where("false"), ["anomesdia"]) is None
