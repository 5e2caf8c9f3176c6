"""Run one load job end to end: window, load, results and run manifest.

A :class:`JobSpec` describes a target and how its window is chosen. The
transform is a function of the window keys returning the rows to load, built
from sources the caller has read. Only window keys and per-partition results
reach the driver; rows never do.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from typing import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partwise.functions.keys import key_date
from partwise.operators.journal import journaled_load
from partwise.operators.loads import RESULT_SCHEMA, Target, load_partitions, table_exists
from partwise.plans.windows import window_keys
from partwise.sources.schemas import RUN_MANIFESTS
from partwise.sources.tables import table_path


@dataclass(frozen=True)
class SourceSpec:
    """A declared upstream source: table name, key names, lag in its own unit."""

    table: str
    key_names: tuple[str, ...]
    lag: int = 0


@dataclass(frozen=True)
class JobSpec:
    """Parameters of one load job (all window fields honoured, typed)."""

    name: str
    target: Target
    key_style: str
    as_of: dt.date
    lag: int = 0
    reprocess: bool = False
    lookback: int = 0
    cutoff_day: int | None = None
    start_key: str | None = None
    end_key: str | None = None
    placement: str = "by_value"
    owner: str | None = None
    transform_text: str = ""
    sources: tuple[SourceSpec, ...] = field(default_factory=tuple)
    job_id: int | None = None


@dataclass
class RunOutcome:
    execution_id: str
    job_id: int | None
    keys: list[str]
    results: DataFrame
    manifest: DataFrame


def spec_window(spark: SparkSession, spec: JobSpec) -> list[str]:
    return window_keys(
        spark,
        spec.key_style,
        as_of=spec.as_of,
        lag=spec.lag,
        reprocess=spec.reprocess,
        lookback=spec.lookback,
        cutoff_day=spec.cutoff_day,
        start_key=spec.start_key,
        end_key=spec.end_key,
    )


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _database(name: str) -> tuple[str, str]:
    database, _, table = name.rpartition(".")
    return database or "default", table


def run_load(
    spark: SparkSession,
    spec: JobSpec,
    transform: Callable[[Sequence[str]], DataFrame],
    latest_sources: dict[str, dict[str, str] | None] | None = None,
    approved: bool = True,
    keys: Sequence[str] | None = None,
    finished: Sequence[tuple] = (),
    journal: str | None = None,
    versions: Mapping[str, str] | None = None,
) -> RunOutcome:
    """Plan the window, load it, and describe the run.

    ``latest_sources`` maps each declared source to its newest partition at run
    time, recorded in the manifest's lineage. A job that is not ``approved`` runs
    no query and writes no data, but has a manifest like any other. ``keys`` takes
    the place of the planned window. ``finished`` holds result rows of partitions
    that an earlier run has loaded; they are not loaded again. With a ``journal``
    folder, the window is loaded in batches and a later run of the same ``versions``
    (by default, of the same bounds) goes on after the last one.

    An error outside of single partitions is a result row without a partition.
    """
    execution_id = f"exec_{_now():%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"
    started, window, rows = _now(), list(keys or []), []
    if approved:
        try:
            window = spec_window(spark, spec) if keys is None else window
            done = [r for r in finished if r[0] in window]
            left = [k for k in window if k not in {r[0] for r in done}]
            if journal:
                same = dict.fromkeys(left, f"{spec.start_key}-{spec.end_key}" if spec.start_key else spec.as_of.isoformat())
                loaded = journaled_load(spark, spec.target, left, transform, journal, versions or same, placement=spec.placement).drop("version")
            else:
                loaded = load_partitions(spark, spec.target, left, transform, placement=spec.placement)
            rows = done + [tuple(r) for r in loaded.collect()]
        except Exception as error:
            rows = [(None, None, "Failed", round((_now() - started).total_seconds(), 3), None, str(error))]
    else:
        rows = [(k, "blocked", None, None, None, None) for k in window]
    ended = _now()
    database, table = _database(spec.target.name)
    params = {
        "db": database,
        "table_name": table,
        "key_style": spec.key_style,
        "as_of": spec.as_of.isoformat(),
        "lag": str(spec.lag),
        "reprocess": str(spec.reprocess).lower(),
        "lookback": str(spec.lookback),
        "cutoff_day": "" if spec.cutoff_day is None else str(spec.cutoff_day),
        "start_key": spec.start_key or "",
        "end_key": spec.end_key or "",
        "placement": spec.placement,
        "owner": spec.owner or "",
        "verdict": "APPROVED" if approved else "BLOCKED",
    }
    latest = latest_sources or {}
    ddl = spark.sql(f"SHOW CREATE TABLE {spec.target.name}").first()[0] if table_exists(spark, spec.target.name) else None
    manifest_row = (
        execution_id,
        spec.job_id,
        spec.name,
        (None, started, ended),
        params,
        (f"{database}.{table}", None, None, ddl),
        (
            sum(1 for r in rows if r[2]),
            sum(1 for r in rows if r[2] == "Success"),
            sum(1 for r in rows if r[2] == "Failed"),
            round((ended - started).total_seconds(), 2),
        ),
        (
            spec.transform_text,
            [(*_database(s.table), "string", "/".join(s.key_names), latest.get(s.table), s.lag) for s in spec.sources],
        ),
    )
    results = spark.createDataFrame(rows, RESULT_SCHEMA)
    return RunOutcome(execution_id, spec.job_id, window, results, spark.createDataFrame([manifest_row], RUN_MANIFESTS))


def resume_load(
    spark: SparkSession,
    spec: JobSpec,
    transform: Callable[[Sequence[str]], DataFrame],
    earlier: DataFrame | None = None,
) -> RunOutcome:
    """Restart a load that stopped midway so the target ends as if it had not.

    ``earlier`` holds partition results of the stopped run. Partitions that it
    recorded as loaded keep their files; all others of the window are replaced
    wholesale, so a partition that was half written ends complete. A lost catalog
    entry is made again over the stored partitions. The results list the whole
    window, and running it again changes nothing.
    """
    finished = []
    if earlier is not None:
        done = earlier.where((F.col("status") == "Success") & F.col("partition").isNotNull())
        finished = [tuple(r) for r in done.select(*StructType.fromDDL(RESULT_SCHEMA).names).dropDuplicates(["partition"]).collect()]
    return run_load(spark, spec, transform, finished=finished)


def save_run(outcome: RunOutcome, history_dir: str) -> None:
    """Append the run's manifest and partition results to the history tables.

    The folder then holds ``run_manifests`` and ``run_partition_results`` in the
    form that all run-history queries read.
    """
    outcome.manifest.write.mode("append").parquet(table_path(history_dir, "run_manifests"))
    (
        outcome.results.withColumns({
            "execution_id": F.lit(outcome.execution_id),
            "job_id": F.lit(outcome.job_id).cast("bigint"),
            "query_id": F.lit(None).cast("string"),
            "error_step": F.when(F.col("error_message").isNotNull(), F.lit("load")),
        })
        .write.mode("append")
        .parquet(table_path(history_dir, "run_partition_results"))
    )


def latest_key(df: DataFrame, keys: Sequence[str]) -> dict[str, str] | None:
    """Newest partition of a source DataFrame by date; malformed keys do not count.

    Only the key columns are read; the newest is found in a single aggregate.
    """
    best = df.select(*keys, key_date(keys).alias("_day")).where("_day is not null").agg(
        F.max_by(F.struct(*keys), F.struct("_day", *keys)).alias("m")
    ).first()["m"]
    return best.asDict() if best else None
