"""Compaction and restored catalogs, on rows and statements made by the tests."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from partwise.operators import loads as L
from partwise.operators.compaction import compact
from partwise.operators.ddl import columns_of, restore_tables
from partwise.session import unique_table_name
from partwise.sources.schemas import SCHEMAS


def test_compaction_merges_small_files_once(spark, tmp_path):
    t = L.Target(unique_table_name("small"), str(tmp_path / "table"), ("m", "d"))
    rows = spark.range(400).select("id", F.concat(F.lit("v"), F.col("id") % 7).alias("v"), F.when(F.col("id") % 4 > 0, F.col("id") % 4).cast("string").alias("m"), F.lit("03").alias("d"))
    L.create_table(spark, t, rows.schema)
    rows.repartition(5).write.insertInto(t.name)
    rows.where("m = '1'").limit(1).withColumn("m", F.lit("single")).write.insertInto(t.name)
    before = sorted(map(str, spark.table(t.name).collect()))
    files = lambda: {(p, f) for p, _, names in os.walk(t.location) for f in names if f.startswith("part-")}
    report = {r.m: (r.files_before, r.files_after) for r in compact(spark, t).collect()}
    assert report == {None: (5, 1), "1": (5, 1), "2": (5, 1), "3": (5, 1)}
    assert sorted(map(str, spark.table(t.name).collect())) == before
    kept = files()
    assert compact(spark, t).count() == 0 and files() == kept and len(kept) == 5


def test_a_task_merges_one_file(spark, tmp_path):
    t = L.Target(unique_table_name("tasks"), str(tmp_path / "table"), ("m",))
    rows = spark.range(400).select("id", (F.col("id") % 20).cast("string").alias("m"))
    L.create_table(spark, t, rows.schema)
    rows.repartition(3).write.insertInto(t.name)
    assert compact(spark, t).count() == 20
    # a file's name begins with the number of the task that wrote it
    tasks = [f.split("-")[1] for _, _, names in os.walk(t.location) for f in names if f.startswith("part-")]
    assert len(tasks) == len(set(tasks)) == 20


DDL = "CREATE EXTERNAL TABLE `{}`(\n  `Id` bigint,\n  `price` DECIMAL(12,2),\n  `tags` map<string,array<int>>)\nPARTITIONED BY (\n  `day` string)\nROW FORMAT SERDE 'parquet'\nLOCATION\n  'x'"


def test_columns_of_recorded_statements():
    assert [(c.name, c.data_type, c.is_partition) for c in columns_of(DDL)] == [
        ("id", "bigint", False), ("price", "decimal(12,2)", False), ("tags", "map<string,array<int>>", False), ("day", "string", True)]
    for text in ("", "DROP TABLE `x`", "CREATE TABLE `x` (`a` int", "CREATE TABLE `x` (a int)"):
        with pytest.raises(ValueError):
            columns_of(text)


def test_lost_tables_come_back_empty(spark):
    db = unique_table_name("restored")

    def manifest(i, table, ddl):
        return (f"e{i}", 1, "p", None, {"db": db, "table_name": table}, (None, None, None, ddl), None, None)

    rows = [manifest(1, "a", "CREATE TABLE `x` (`old` int)"), manifest(2, "a", DDL), manifest(3, "a", None), manifest(4, "b", "nonsense"), manifest(5, "c", "CREATE TABLE `x` (`k` no_such_type)")]
    columns, unread = restore_tables(spark, spark.createDataFrame(rows, SCHEMAS["run_manifests"]))
    assert [r.column_name for r in columns.orderBy("position").collect()] == ["id", "price", "tags", "day"]
    assert spark.table(f"{db}.a").columns == ["id", "price", "tags", "day"] and spark.table(f"{db}.a").count() == 0
    assert {r.target_table for r in unread.collect()} == {f"{db}.b", f"{db}.c"}


def test_files_of_a_lost_table_do_not_stop_its_return(spark):
    db = unique_table_name("lost")
    manifest = ("e", 1, "p", None, {"db": db, "table_name": "a"}, (None, None, None, DDL), None, None)
    spark.sql(f"CREATE DATABASE {db}")
    folder = spark.catalog.getDatabase(db).locationUri
    spark.range(3).write.parquet(f"{folder}/a")
    columns, unread = restore_tables(spark, spark.createDataFrame([manifest], SCHEMAS["run_manifests"]))
    assert columns.count() == 4 and unread.count() == 0 and spark.table(f"{db}.a").count() == 0
    assert spark.read.parquet(f"{folder}/a").count() == 3


def test_many_tables_are_restored_side_by_side(spark, monkeypatch):
    db, statements, both = unique_table_name("many"), [], threading.Barrier(2, timeout=20)
    rows = [(f"e{i}", 1, "p", None, {"db": db, "table_name": f"t{i}"}, (None, None, None, DDL), None, None) for i in range(4)]
    plain = type(spark).sql

    def sql(self, text, *args, **options):
        statements.append(text)
        # goes on when another table's statement has come as well
        if text.startswith("CREATE TABLE"):
            both.wait()
        return plain(self, text, *args, **options)

    monkeypatch.setattr(type(spark), "sql", sql)
    columns, unread = restore_tables(spark, spark.createDataFrame(rows, SCHEMAS["run_manifests"]))
    assert columns.count() == 16 and unread.count() == 0
    assert sum(s.startswith("CREATE DATABASE") for s in statements) == 1
