"""The feed of open problems agrees with the reports it gathers."""

from __future__ import annotations

from partwise.jobs import history, monitoring, readiness
from partwise.jobs.common import tables, workspace
from partwise.operators.alerts import partition_alerts
from partwise.operators.customer_months import customer_months, load_customer_months


def _pairs(rows, key="partition"):
    return {(r["job_id"], r[key]) for r in rows.collect()}


def test_feed_has_every_open_problem_once(spark, odd_dir):
    feed = monitoring.owner_alert_feed(spark, odd_dir)
    got = {(r.job_id, r.partition): r.problem for r in feed.collect()}
    assert feed.count() == len(got)
    missing = _pairs(history.missing_loads(spark, odd_dir), "partition_key")
    waiting = _pairs(readiness.readiness_checks(spark, odd_dir).where("not exists"), "target_partition")
    want = dict.fromkeys(_pairs(readiness.late_source_reload_plan(spark, odd_dir)), "EARLY")
    want |= {pair: "BLOCKED" if pair in waiting else "MISSING" for pair in missing}
    want |= dict.fromkeys(_pairs(history.failed_partition_retry_plan(spark, odd_dir)), "FAILED")
    assert got == want and len(set(got.values())) > 2


def test_repeated_rows_change_no_alert(spark, odd_dir):
    jobs, listing, results = tables(spark, odd_dir, "job_specs", "partition_listing", "run_partition_results")
    once, twice = partition_alerts(jobs, listing, results), partition_alerts(jobs, listing.union(listing), results.union(results))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_customer_months_load_again_without_change(spark, odd_dir):
    sources = tables(spark, odd_dir, "tb_pedidos", "tb_faturamento_cliente", "tb_logistica", "tb_clickstream")
    target = workspace(spark, "months_test").target("customer_months", ("anomes",))
    first = sorted(map(str, load_customer_months(spark, customer_months(*sources), target).collect()))
    again = customer_months(*(rows.union(rows) for rows in sources))
    assert sorted(map(str, load_customer_months(spark, again, target).collect())) == first and first
