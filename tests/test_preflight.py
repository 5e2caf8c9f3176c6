"""Faults in the SQL of load jobs are found without loading anything (made-up jobs)."""

from __future__ import annotations

import pytest

from partwise.jobs import readiness
from partwise.operators.preflight import preflight

RAW = {"raw_db.orders": "id string, total double, anomesdia string", "raw_db.bills": "id string, anomes string"}

JOBS = [
    # reads the target of a later job, which is sound
    (1, "sot.top", "anomesdia", "SELECT max(n) AS n, anomesdia FROM sot.per_day WHERE anomesdia = '{anomesdia}' GROUP BY 2", None),
    (2, " SOT.Per_Day ", " ANOMESDIA ", "SELECT count(*) AS n, anomesdia FROM raw_db.orders GROUP BY anomesdia", None),
    (3, "sot.c", "anomes", "SELEC id FROM raw_db.orders", "SYNTAX"),
    (4, "sot.d", "anomes", "SELECT nothing FROM raw_db.absent", "TABLE"),
    # a missing table counts before a missing column, wherever they stand
    (5, "sot.e", "anomes", "SELECT * FROM (SELECT nothing FROM raw_db.orders) JOIN raw_db.absent", "TABLE"),
    (6, "sot.f", "anomesdia", "SELECT o.nothing, anomesdia FROM raw_db.orders o", "COLUMN"),
    (7, "sot.g", "anomesdia", "SELECT anomesdia FROM sot.f", "TABLE"),
    (8, "sot.h", "anomesdia", "SELECT id, count(*), anomesdia FROM raw_db.orders GROUP BY anomesdia", "OTHER"),
    (9, "sot.i", "anomes", "SELECT id FROM raw_db.orders WHERE anomesdia LIKE '{anomes}%'", "KEY"),
    (10, "sot.j", "anomes", "SELECT anomes FROM sot.k", "TABLE"),
    (11, "sot.k", "anomes", "SELECT anomes FROM sot.j", "TABLE"),
    (12, "sot.l", "anomes", "SELECT anomes FROM sot.l", "TABLE"),
    (13, "sot.m", "anomes", "WITH b AS (SELECT * FROM `raw_db`.`bills`) SELECT b.id, {anomes} AS Anomes FROM b JOIN RAW_DB.orders USING (id)", None),
    (14, "sot.n", "anomes", "SELECT anomes FROM raw_db.bills JOIN raw_db.orders USING (anomes)", "COLUMN"),
    (15, "sot.o", "anomes", "CREATE TABLE made_by_a_job (id int) USING parquet", "OTHER"),
    (16, "sot.p", "anomes", "", "SYNTAX"),
    (17, "sot.q", "anomes", "SELECT anomes FROM sot.j WHERE id IN (SELECT id FROM raw_db.orders)", "TABLE"),
]


@pytest.mark.parametrize("turned", [False, True])
def test_every_kind_of_fault(spark, turned):
    rows = [job[:4] for job in JOBS]
    jobs = spark.createDataFrame(rows[::-1] if turned else rows, "job_id long, target_table string, key_style string, transform_sql string")
    before = {t.name for t in spark.catalog.listTables()}
    found = {r.job_id: (r.problem, r.message) for r in preflight(jobs, RAW).collect()}
    assert {job: problem for job, (problem, _) in found.items()} == {job[0]: job[4] for job in JOBS}
    assert all((message is None) == (problem is None) for problem, message in found.values())
    assert {t.name for t in spark.catalog.listTables()} == before


def test_given_jobs(spark, small_dir):
    found = {r.problem for r in readiness.job_sql_preflight(spark, small_dir).collect()}
    assert None in found and "COLUMN" in found and found <= {None, "COLUMN", "TABLE"}


def test_no_jobs(spark):
    assert preflight(spark.createDataFrame([], "job_id long, target_table string, key_style string, transform_sql string"), RAW).count() == 0
