"""Partitions, files and SQL sources as Spark's catalog and parser know them."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from partwise.functions.keys import valid_day_key
from partwise.jobs import loads, monitoring, readiness
from partwise.jobs.common import workspace
from partwise.operators import loads as L
from partwise.operators.readiness import latest_partition, partition_inventory, readiness_checks, source_freshness
from partwise.operators.sqlsources import sql_sources, tables_in_sql, with_sql_sources
from partwise.sources import read_table
from partwise.sources.catalog import catalog_partitions, table_storage
from partwise.sources.logs import read_log_files
from partwise.sources.schemas import JOB_SPECS
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def stored(spark):
    """A table with odd key values, loaded twice for some of them."""
    target = workspace(spark, "catalog_test").target("odd_keys", ("year", "day"))
    rows = [(i, "2024", d) for i, d in enumerate(["3", "03", None, "", "a/b c+d", "é:%", "3", "03"])]
    L.first_load(spark, spark.createDataFrame(rows, "n int, year string, day string"), target)
    spark.createDataFrame([(9, "2024", "3")], "n int, year string, day string").write.insertInto(target.name)
    L.clear_partition(spark, target, {"year": "2024", "day": "03"})
    return target


def test_partitions_come_from_the_catalog(spark, stored):
    listing = catalog_partitions(spark, {"raw_db.odd": stored.name})
    assert {r.partition_spec for r in listing.collect()} == {
        "year=2024/day=3", "year=2024/day=03", "year=2024/day=__HIVE_DEFAULT_PARTITION__", "year=2024/day=a%2Fb c+d", "year=2024/day=é%3A%25"}
    assert latest_partition(listing).first().table_name == "raw_db.odd"
    assert partition_inventory(listing).where("key_name = 'day'").count() == 5
    assert catalog_partitions(spark, {}).count() == 0


def test_storage_agrees_with_rows_and_files(spark, stored):
    found = {r.day: r[2:] for r in table_storage(spark, stored.name).collect()}
    assert {d: n for d, (n, _, _) in found.items()} == {"3": 3, "03": 0, None: 2, "a/b c+d": 1, "é:%": 1}
    files = [os.path.join(d, f) for d, _, names in os.walk(stored.location) for f in names if f.endswith(".parquet")]
    assert sum(f for _, f, _ in found.values()) == len(files)
    assert sum(b for _, _, b in found.values()) == sum(map(os.path.getsize, files))
    assert found["3"][1] >= 2


def test_storage_report_holds_all_clicks(spark, odd_dir):
    report = monitoring.table_storage_report(spark, odd_dir).collect()
    clicks = read_table(spark, odd_dir, "tb_clickstream")
    assert sum(r.n_rows for r in report) == clicks.count()
    blank = lambda c: F.when(F.col(c) != "", F.col(c)).alias(c)
    assert {tuple(r[:3]) for r in report} == {tuple(r) for r in clicks.select(*map(blank, ("year", "month", "day"))).distinct().collect()}
    assert all(r.n_files for r in report if r.n_rows)


def test_customer_view_asks_the_catalog_for_newest_partitions(spark, odd_dir):
    catalog = {}
    for name in ("tb_pedidos", "tb_faturamento_cliente", "tb_logistica", "tb_clickstream"):
        target = workspace(spark, "view_sources").target(name, monitoring.SOURCE_KEYS[name])
        rows = read_table(spark, odd_dir, name)
        L.first_load(spark, rows, target)
        catalog[name] = target.name
    spark.sql(f"ALTER TABLE {catalog['tb_pedidos']} ADD PARTITION (anomesdia = '20990101')")
    view, manifest = loads.customer_view_of_tables(spark, catalog)
    assert_matches(view, odd_dir, loads.CUSTOMER_VIEW_LOAD_SQL)
    latest = {s.table: s.partition_value for s in manifest.first().lineage.upstream_sources}
    # no row has this key, but the catalog lists it
    assert latest["tb_pedidos"] == {"anomesdia": "20990101"} and set(latest) == set(catalog)


SQL_WITH_TABLES = [
    ("SELECT * FROM Raw_DB.`Orders` o -- JOIN raw_db.none", ["raw_db.orders"]),
    ("WITH a AS (SELECT * FROM d.x), b AS (SELECT * FROM a) SELECT * FROM b JOIN d.y USING (i) /* d.z */", ["d.x", "d.y"]),
    ("SELECT (SELECT max(i) FROM d.x) FROM d.y WHERE i IN (SELECT i FROM d.z) AND t = 'FROM d.text' AND k = '{anomesdia}'", ["d.x", "d.y", "d.z"]),
    # a name that WITH defines inside a subquery is a table outside of it
    ("SELECT * FROM (WITH c AS (SELECT 1 AS i) SELECT * FROM c) UNION ALL SELECT i FROM c", ["c"]),
    ("WITH x AS (SELECT * FROM x) SELECT * FROM x", ["x"]),
    ("SELECT explode(sequence(1, 3))", []),
]


@pytest.mark.parametrize("text, expected", SQL_WITH_TABLES)
def test_tables_in_sql(spark, text, expected):
    assert tables_in_sql(spark, text) == expected


def test_faulty_sql_is_reported(spark):
    with pytest.raises(ParseException):
        tables_in_sql(spark, "SELEC * FROM d.x")


def test_undeclared_sources_are_checked_like_others(spark, odd_dir):
    jobs, listing = read_table(spark, odd_dir, "load_jobs"), read_table(spark, odd_dir, "partition_listing")
    bare = jobs.withColumn("sources", F.expr("CAST(array() AS array<struct<source_table: string, key_names: array<string>, lag: int>>)"))
    found, faulty = sql_sources(bare)
    assert faulty.count() == 0
    filled = with_sql_sources(bare, found, listing)
    assert [f.dataType for f in filled.schema] == [f.dataType for f in read_table(spark, odd_dir, "load_jobs").schema]
    raw = lambda df: {(r.job_id, r.source_table) for r in df.collect() if r.source_table.startswith("raw_db.")}
    assert raw(source_freshness(filled, listing)) == raw(found)
    assert raw(readiness_checks(filled, listing)) <= raw(found)
    # what is declared stays as it is
    assert with_sql_sources(jobs, found, listing).count() == jobs.count()


def test_snapshot_depends_on_declarations_only_in_one_column(spark, odd_dir, tmp_path):
    whole = readiness.sql_source_snapshot(spark, odd_dir).collect()
    assert whole and all(r.source_table.startswith("raw_db.") and r.partition_keys for r in whole)
    newest = read_table(spark, odd_dir, "tb_pedidos").where(valid_day_key("anomesdia")).agg(F.max("anomesdia")).first()[0]
    assert {r.latest_partition for r in whole if r.source_table == "raw_db.tb_pedidos"} == {f"anomesdia={newest}"}
    for name in os.listdir(odd_dir):
        if name.startswith("tb_"):
            os.symlink(f"{odd_dir}/{name}", tmp_path / name)
    jobs = read_table(spark, odd_dir, "job_specs")
    extra = spark.createDataFrame([(1, "SELEC"), (2, "SELECT * FROM raw_db.gone")], "job_id long, transform_sql string")
    jobs = jobs.withColumn("sources", F.lit(None).cast(jobs.schema["sources"].dataType)).unionByName(extra, allowMissingColumns=True)
    jobs.select(*[f.split()[0] for f in JOB_SPECS.split(", ") if " " in f and f.split()[0] in jobs.columns]).write.parquet(f"{tmp_path}/job_specs.parquet")
    bare = readiness.sql_source_snapshot(spark, str(tmp_path)).collect()
    facts = lambda rows: {(r.job_id, r.source_table, r.partition_keys, r.latest_partition) for r in rows}
    assert facts(bare) == facts(whole) and not any(r.declared for r in bare)


def test_log_files(spark, tmp_path):
    # made-up logs: whole, with odd white space, cut off, empty, without events, followed by text
    event = '{"timestamp": "2024-01-02T03:04:05+00:00", "level": "INFO", "logger": "a", "message": "one\\ntwo", "module": "m"}'
    files = {"db/t/logs/a.json": f"[{event},{event}]", "db/t/b c+.json": f"[\n\n  {event}\n]\n", "cut.json": f"[{event}, {event[:30]}",
             "none.json": "", "quiet.json": "[]", "more.json": f"[{event}] x"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    events, broken = read_log_files(spark, str(tmp_path))
    assert sorted(r.log_file for r in events.collect()) == ["db/t/b c+.json", "db/t/logs/a.json", "db/t/logs/a.json"]
    row = events.first()
    assert (str(row.timestamp), row.message) == ("2024-01-02 03:04:05", "one\ntwo")
    assert {r.log_file: r.content for r in broken.collect()} == {n: files[n] for n in ("cut.json", "none.json", "more.json")}
