"""Readiness checks, verdicts and latest partitions on small catalog listings."""

from __future__ import annotations

import datetime as dt

from partwise.operators import readiness as R

LISTING = "table_name string, partition_spec string, key_types array<string>, registered_at timestamp"
JOBS = (
    "job_id bigint, target_table string, key_style string, lag int, reprocess boolean, lookback int, "
    "cutoff_day int, start_key string, end_key string, as_of date, "
    "sources array<struct<source_table: string, key_names: array<string>, lag: int>>"
)
NOW = dt.datetime(2024, 3, 2)


def _listing(spark, rows):
    return spark.createDataFrame([(t, s, k, NOW) for t, s, k in rows], LISTING)


def test_latest_partition_compares_by_type(spark):
    listing = _listing(
        spark,
        [
            ("db.a", "n=9", ["int"]),
            ("db.a", "n=10", ["int"]),
            ("db.b", "n=9", ["string"]),
            ("db.b", "n=10", ["string"]),
            ("db.c", "year=2023/month=12", ["string", "string"]),
            ("db.c", "year=2024/month=01", ["string", "string"]),
            ("DB.D ", "n=__HIVE_DEFAULT_PARTITION__", ["int"]),
            ("db.d", "n=3", ["int"]),
        ],
    )
    got = {r.table_name: r.latest_spec for r in R.latest_partition(listing).collect()}
    assert got == {"db.a": "n=10", "db.b": "n=9", "db.c": "year=2024/month=01", "db.d": "n=3"}


def _jobs(spark, sources):
    return spark.createDataFrame(
        [(1, "sot.t", "anomesdia", 0, False, 0, None, "20240301", "20240301", dt.date(2024, 3, 2), sources)], JOBS
    )


SOURCES = [
    ("raw.daily", ["anomesdia"], 0),
    ("raw.monthly", ["anomes"], 1),
    ("raw.iso", ["data"], 1),
    ("raw.clicks", ["year", "month", "day"], 2),
]
ALL_LISTED = [
    ("raw.daily", "anomesdia=20240301", ["string"]),
    ("raw.monthly", "anomes=202402", ["string"]),
    ("raw.iso", "data=2024-02-29", ["string"]),
    ("raw.clicks", "year=2024/month=02/day=28", ["string", "string", "string"]),
]


def test_expected_partitions_and_verdicts(spark):
    jobs = _jobs(spark, SOURCES)
    checks = R.readiness_checks(jobs, _listing(spark, ALL_LISTED))
    got = {(r.source_table, r.expected_spec, r.lag_applied, r.exists) for r in checks.collect()}
    assert got == {
        ("raw.daily", "anomesdia=20240301", 0, True),
        ("raw.monthly", "anomes=202402", 1, True),
        ("raw.iso", "data=2024-02-29", 1, True),
        ("raw.clicks", "year=2024/month=02/day=28", 2, True),
    }
    assert R.readiness_verdict(jobs, checks).first().status == "APPROVED"

    missing = _listing(spark, ALL_LISTED[:3])
    verdict = R.readiness_verdict(jobs, R.readiness_checks(jobs, missing)).first()
    assert (verdict.status, verdict.n_checks, verdict.n_failed) == ("BLOCKED", 4, 1)


def test_int_typed_parts_match_as_integers(spark):
    jobs = _jobs(spark, [("raw.fx", ["ano", "mes", "dia"], 1)])
    listing = _listing(spark, [("raw.fx", "ano=2024/mes=2/dia=29", ["int", "int", "int"])])
    row = R.readiness_checks(jobs, listing).first()
    assert row.expected_spec == "ano=2024/mes=2/dia=29" and row.exists


def test_job_without_sources_is_approved(spark):
    jobs = _jobs(spark, [])
    verdict = R.readiness_verdict(jobs, R.readiness_checks(jobs, _listing(spark, ALL_LISTED))).first()
    assert (verdict.status, verdict.n_checks) == ("APPROVED", 0)


def test_gap_report(spark):
    listing = _listing(
        spark,
        [
            ("raw.d", "anomesdia=20240101", ["string"]),
            ("raw.d", "anomesdia=20240104", ["string"]),
            ("raw.m", "anomes=202401", ["string"]),
            ("raw.m", "anomes=202403", ["string"]),
            ("raw.bad", "anomesdia=2024x", ["string"]),
        ],
    )
    got = sorted((r.table_name, r.missing_day.isoformat()) for r in R.partition_gap_report(listing).collect())
    assert got == [("raw.d", "2024-01-02"), ("raw.d", "2024-01-03"), ("raw.m", "2024-02-01")]


def test_loads_before_their_sources_are_planned_again(spark):
    jobs = _jobs(spark, [("raw.daily ", ["anomesdia"], 0), ("raw.monthly", ["anomes"], 1), ("RAW.parts", ["ano", "mes"], 0)])
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    listing = spark.createDataFrame([
        ("raw.daily", "anomesdia=20240301", ["string"], at(5)), ("raw.daily", "anomesdia=20240301", ["string"], at(9)), ("raw.daily", "anomesdia=20240302", ["string"], at(2)),
        ("raw.monthly", "anomes=202402", ["string"], at(1)), ("RAW.Parts", "ano=2024/mes=03", ["int", "int"], at(4, 7))], LISTING.replace("timestamp", "timestamp_ntz"))
    row = lambda day, part, status="Success", job=1: (f"exec_202403{day}_120000", job, part, status)
    results = spark.createDataFrame([
        row("02", "20240301"), row("04", "20240301"), row("04", "20240301"), row("08", "20240301", "Failed"), row("03", "20240302"), row("04", "20240303"),
        row("02", "2024-03-01"), row("02", "202403"), row("02", "20240231"), row("02", "20240301x"), row("02", None), row("02", "20240301", job=9), row("01", "2024")],
        "execution_id string, job_id bigint, partition string, status string")
    found = {r.partition: tuple(r)[2:] for r in R.late_source_reloads(results, jobs, listing).collect()}
    assert found == {
        "20240301": (at(4, 12), at(5), 1, 0),  # loaded again after the parts had come, but before the day
        "20240302": (at(3, 12), at(4, 7), 1, 0),
        "2024-03-01": (at(2, 12), at(5), 2, 0),
        "202403": (at(2, 12), at(5), 2, 0),
    }
