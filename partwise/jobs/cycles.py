"""Run many load jobs from their own SQL, each behind its readiness gate.

Job specs, windows and checks are metadata, a few rows for each job, and are
planned for all jobs together. The loads themselves run one job after another,
so that a job can read what another has just loaded.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.jobs.common import tables, workspace
from partwise.jobs.readiness import audit_folder
from partwise.operators.readiness import audited_verdicts, normalize_name
from partwise.operators.runs import JobSpec, SourceSpec, run_load, save_run
from partwise.operators.sqltemplate import run_template
from partwise.plans.graph import job_dependency_levels
from partwise.plans.windows import job_window_plan
from partwise.session import unique_table_name
from partwise.sources import read_table

RAW_TABLES = ("tb_pedidos", "tb_faturamento_cliente", "tb_logistica", "tb_clickstream", "tb_vendas_raw")


def readiness_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every job whose sources are registered, skip the others, and return the run history."""
    return _run_jobs(spark, data_dir, chained=False)


def daily_load_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same, with partitions loaded earlier in this cycle counting as registered."""
    return _run_jobs(spark, data_dir, chained=True)


def _run_jobs(spark: SparkSession, data_dir: str, chained: bool) -> DataFrame:
    jobs, listing = tables(spark, data_dir, "load_jobs", "partition_listing")
    ws = workspace(spark, "gated_loads")
    # names in the jobs' SQL, and what they stand for in this run
    names = {}
    for table in RAW_TABLES:
        names[f"raw_db.{table}"] = unique_table_name(table)
        read_table(spark, data_dir, table).createOrReplaceTempView(names[f"raw_db.{table}"])

    windows = defaultdict(list)
    for row in job_window_plan(jobs).orderBy("partition_key").collect():
        if row.partition_key is not None:
            windows[row.job_id].append(row.partition_key)
    checks = defaultdict(list)
    for row in audited_verdicts(jobs, listing, audit_folder(spark))[0].collect():
        checks[row.job_id].append(row)
    levels = {r.job_id: r.level for r in job_dependency_levels(jobs).collect()}

    loaded: set[tuple[str, str]] = set()
    for job in sorted(jobs.withColumn("target", normalize_name("target_table")).collect(), key=lambda j: (levels[j.job_id] is None, levels[j.job_id], j.job_id)):
        present = (c.exists or (chained and (c.source_table, c.expected_spec) in loaded) for c in checks[job.job_id])
        approved = all(present) and not (chained and levels[job.job_id] is None)
        style = job.key_style.strip().lower()
        spec = JobSpec(
            name=job.job_name or job.target,
            # tables of one name in different databases have folders of their own
            target=ws.target(job.target, (style,)),
            key_style=style,
            as_of=job.as_of,
            lag=job.lag or 0,
            reprocess=bool(job.reprocess),
            lookback=job.lookback or 0,
            cutoff_day=job.cutoff_day,
            start_key=job.start_key,
            end_key=job.end_key,
            # a query is run for one key at a time, and its rows belong to that key
            placement="stamp",
            owner=job.owner,
            transform_text=job.transform_sql,
            sources=tuple(SourceSpec(s.source_table, tuple(s.key_names), s.lag or 0) for s in job.sources),
            job_id=job.job_id,
        )
        query = re.sub(r"\b\w+\.\w+\b", lambda m: names.get(m[0].lower(), m[0]), job.transform_sql)
        outcome = run_load(spark, spec, lambda keys: run_template(spark, query, keys[0]), approved=approved, keys=windows[job.job_id])
        save_run(outcome, ws.path("history"))
        if approved:
            names[job.target] = spec.target.name
            done = outcome.results.where("status = 'Success'").select("partition").collect()
            loaded |= {(job.target, f"{style}={r.partition}") for r in done}

    runs = read_table(spark, ws.path("history"), "run_manifests").select("execution_id", "job_id", F.col("parameters")["verdict"].alias("verdict"))
    results = spark.read.parquet(f"{ws.path('history')}/run_partition_results.parquet").select(
        "execution_id", F.col("partition").alias("partition_key"), "status", F.col("rows_written").alias("n_rows"))
    return runs.join(results, "execution_id", "left").select("job_id", "partition_key", "verdict", "status", "n_rows")
