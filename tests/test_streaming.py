"""Streams restarted from their checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from partwise.operators.loads import Target
from partwise.session import unique_table_name
from partwise.sources.schemas import CLICKS, ORDERS, RUN_LOGS
from partwise.sources.tables import read_stream, stream_table
from partwise.streaming import jobs as S

T0 = dt.datetime(2024, 1, 5, 10, 0, 0)


def _land(spark, folder, name, rows, schema, part):
    """Drop one Parquet file named after the feed into the landing folder."""
    staging = tempfile.mkdtemp(prefix="partwise-staging-")
    out = os.path.join(staging, "out")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
    (written,) = glob.glob(os.path.join(out, "part-*.parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(written, os.path.join(folder, f"{name}-{part}.parquet"))


def _clicks(i, y="2024", m="1", d="5"):
    return (f"ev{i}", "CLI-1", "/home", 10, T0, y, m, d)


def test_click_stream_restart_dedups_across_batches(spark):
    root = tempfile.mkdtemp(prefix="partwise-stream-")
    landing = os.path.join(root, "landing")
    target = Target(unique_table_name("clicks"), os.path.join(root, "table"), ("year", "month", "day"))
    progress = os.path.join(root, "progress")

    def run():
        stream = read_stream(spark, landing, "tb_clickstream")
        S.clickstream_stream(spark, stream, target, os.path.join(root, "quarantine"), progress).awaitTermination()

    _land(spark, landing, "tb_clickstream", [_clicks(1), _clicks(2), _clicks(2)], CLICKS, "a")
    run()
    # second landing repeats ev1 (a copy arriving later), adds ev3 and a malformed day
    _land(spark, landing, "tb_clickstream", [_clicks(1), _clicks(3, d="05"), _clicks(4, d="32")], CLICKS, "b")
    run()
    run()
    got = sorted((r.evento_id, r.month, r.day) for r in spark.table(target.name).collect())
    assert got == [("ev1", "01", "05"), ("ev2", "01", "05"), ("ev3", "01", "05")]
    bad = spark.read.parquet(os.path.join(root, "quarantine")).select("evento_id").collect()
    assert [r.evento_id for r in bad] == ["ev4"]


def test_order_totals_count_late_copies_once(spark):
    root = tempfile.mkdtemp(prefix="partwise-stream-")
    landing = os.path.join(root, "landing")

    def run():
        stream = read_stream(spark, landing, "tb_pedidos")
        S.order_totals_stream(
            spark, stream, os.path.join(root, "orders"), os.path.join(root, "totals"), os.path.join(root, "p")
        ).awaitTermination()

    created = dt.datetime(2024, 1, 5, 23, 0, 0)
    _land(spark, landing, "tb_pedidos", [("PED1", "C", 10.0, 1, created, "20240105")], ORDERS, "a")
    run()
    _land(
        spark,
        landing,
        "tb_pedidos",
        [("PED1", "C", 10.0, 1, created, "20240105"), ("PED2", "C", -4.0, 1, created, "20240108")],
        ORDERS,
        "b",
    )
    run()
    rows = spark.read.schema(S.ORDER_TOTALS_SCHEMA).parquet(os.path.join(root, "totals")).collect()
    assert [(r.order_day, r.n_orders, r.revenue) for r in rows] == [("20240105", 2, 6.0)]


def test_error_stream_hours(spark):
    root = tempfile.mkdtemp(prefix="partwise-stream-")
    landing = os.path.join(root, "landing")
    f = "db/tb_x/logs/log_20240105_100000.json"
    rows = [
        (f, T0, "ERROR", "L", "boom", "m"),
        (f, T0, "ERROR", "L", "boom", "m"),
        (f, T0 + dt.timedelta(minutes=5), "CRITICAL", "L", "down", "m"),
        (f, T0, "INFO", "L", "ok", "m"),
    ]
    _land(spark, landing, "run_logs", rows, RUN_LOGS, "a")
    stream = read_stream(spark, landing, "run_logs")
    S.error_stream(
        spark, stream, os.path.join(root, "events"), os.path.join(root, "counts"), os.path.join(root, "p")
    ).awaitTermination()
    got = spark.read.schema(S.ERROR_COUNTS_SCHEMA).parquet(os.path.join(root, "counts")).select("target_table", F.col("hour").cast("string"), "n_errors", "n_runs")
    assert [tuple(r) for r in got.collect()] == [("db.tb_x", "2024-01-05 10:00:00", 2, 1)]


def test_a_backlog_is_worked_off_in_parts(spark):
    root = tempfile.mkdtemp(prefix="partwise-stream-")
    landing = os.path.join(root, "in", "tb_clickstream.parquet")
    for i in range(3):
        # each file repeats a view of the one before
        _land(spark, landing, "tb_clickstream", [_clicks(i), _clicks(i + 1)], CLICKS, i)
    target = Target(unique_table_name("clicks"), os.path.join(root, "table"), ("year", "month", "day"))
    stream = stream_table(spark, os.path.join(root, "in"), "tb_clickstream", max_bytes=1)
    query = S.clickstream_stream(spark, stream, target, os.path.join(root, "quarantine"), os.path.join(root, "progress"))
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 3
    assert sorted(r.evento_id for r in spark.table(target.name).collect()) == ["ev0", "ev1", "ev2", "ev3"]
