"""The job dependency graph: which tables feed which, and in what order jobs run.

Edges come from the job specs: a job's target table depends on each declared
source table (names trimmed, lower case). Traversals are breadth-first rounds
of joins; each round extends only the pairs found in the previous round, so a
pair's first discovery is its shortest hop count. Rounds continue until no new
pair appears, so the number of rounds is the graph's depth, not its size, and
each round's state is checkpointed to cut lineage and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.session import cut_lineage


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


def job_targets(jobs: DataFrame) -> DataFrame:
    """``job_id, target`` with normalised names."""
    return jobs.select("job_id", _norm("target_table").alias("target"))


def job_sources(jobs: DataFrame) -> DataFrame:
    """``job_id, source`` per declared source, normalised, distinct."""
    return (
        jobs.select("job_id", F.explode("sources").alias("s"))
        .select("job_id", F.lower(F.trim(F.col("s.source_table"))).alias("source"))
        .where(F.col("source").isNotNull())
        .distinct()
    )


def table_edges(jobs: DataFrame) -> DataFrame:
    """``target, source`` edges; jobs sharing a target pool their sources."""
    return (
        job_targets(jobs)
        .join(job_sources(jobs), "job_id")
        .select("target", "source")
        .distinct()
    )


def upstream_closure(jobs: DataFrame) -> DataFrame:
    """Every ``(target_table, upstream_table, hops)`` reachable along edges."""
    return _closure(table_edges(jobs))


def _closure(edges: DataFrame) -> DataFrame:
    edges = cut_lineage(edges)
    reach = cut_lineage(edges.select(F.col("target").alias("t"), F.col("source").alias("u"), F.lit(1).alias("hops")))
    frontier = reach
    while True:
        step = (
            frontier.join(edges, frontier["u"] == edges["target"])
            .select(frontier["t"], edges["source"].alias("u"), (frontier["hops"] + 1).alias("hops"))
            .join(reach.select("t", "u"), ["t", "u"], "left_anti")
            .groupBy("t", "u")
            .agg(F.min("hops").alias("hops"))
        )
        step = cut_lineage(step)
        if step.isEmpty():
            break
        reach = cut_lineage(reach.unionByName(step))
        frontier = step
    return reach.select(
        F.col("t").alias("target_table"), F.col("u").alias("upstream_table"), F.col("hops").cast("int")
    )


def downstream_impact(jobs: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Every table affected, directly or transitively, when a source is late."""
    closure = closure if closure is not None else upstream_closure(jobs)
    n_jobs = job_targets(jobs).groupBy(F.col("target").alias("affected_table")).agg(
        F.count(F.lit(1)).alias("n_jobs")
    )
    return (
        closure.select(
            F.col("upstream_table").alias("source_table"),
            F.col("target_table").alias("affected_table"),
            "hops",
        )
        .join(n_jobs, "affected_table", "left")
        .select("source_table", "affected_table", "hops", F.coalesce("n_jobs", F.lit(0)).cast("bigint").alias("n_jobs"))
    )


def dependency_cycles(jobs: DataFrame) -> DataFrame:
    """Tables on a directed cycle, with the size of their strongly connected component.

    Tables without a source or without a reader cannot lie on a cycle. They are
    peeled off round by round, and only what is left, mostly nothing, is followed.
    """
    edges = cut_lineage(table_edges(jobs))
    n, before = edges.count(), -1
    while n != before:
        read = edges.select(F.col("source").alias("target")).distinct()
        built = edges.select(F.col("target").alias("source")).distinct()
        edges = cut_lineage(edges.join(read, "target", "left_semi").join(built, "source", "left_semi"))
        n, before = edges.count(), n
    pairs = _closure(edges.select("target", "source")).select(F.col("target_table").alias("a"), F.col("upstream_table").alias("b"))
    back = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
    mutual = pairs.join(back, ["a", "b"])
    on_cycle = mutual.where(F.col("a") == F.col("b")).select("a")
    return (
        mutual.join(on_cycle, "a", "left_semi")
        .groupBy(F.col("a").alias("table_name"))
        .agg(F.count(F.lit(1)).cast("int").alias("cycle_size"))
    )


def job_producers(jobs: DataFrame) -> DataFrame:
    """``job_id, producer_id``: jobs whose target is one of the job's sources."""
    producers = job_targets(jobs).select(F.col("job_id").alias("producer_id"), F.col("target").alias("source"))
    return job_sources(jobs).join(producers, "source").select("job_id", "producer_id").distinct()


def job_dependency_levels(jobs: DataFrame) -> DataFrame:
    """Run level of every job: 0 without producing jobs, else 1 + the deepest producer.

    Jobs on a cycle, or downstream of one, never get every producer levelled
    and keep a null level.
    """
    targets = job_targets(jobs)
    deps = cut_lineage(job_producers(jobs))
    n_deps = deps.groupBy("job_id").agg(F.count(F.lit(1)).alias("_n"))
    levels = cut_lineage(
        targets.join(n_deps, "job_id", "left_anti").select("job_id", F.lit(0).alias("level"))
    )
    while True:
        done = levels.select(F.col("job_id").alias("producer_id"), F.col("level").alias("_pl"))
        ready = (
            deps.join(done, "producer_id")
            .groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("_ready"), F.max("_pl").alias("_max"))
            .join(n_deps, "job_id")
            .where(F.col("_ready") == F.col("_n"))
            .join(levels, "job_id", "left_anti")
            .select("job_id", (F.col("_max") + 1).alias("level"))
        )
        ready = cut_lineage(ready)
        if ready.isEmpty():
            break
        levels = cut_lineage(levels.unionByName(ready))
    return targets.join(levels, "job_id", "left").select(
        "job_id", F.col("target").alias("target_table"), F.col("level").cast("int")
    )


def gate_cascade(jobs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Hold every job whose own gate blocks or that depends on a held job.

    ``cause_job_id`` is the least blocked job upstream, the job itself included.
    Each round hands the least one known so far to the jobs that read from it,
    until none of them learns of a lesser one.
    """
    producers = cut_lineage(job_producers(jobs))
    state = cut_lineage(verdicts.select(
        "job_id", F.col("status").alias("own_status"), F.when(F.col("status") == "BLOCKED", F.col("job_id")).alias("cause")))
    while True:
        known = state.where("cause is not null").select(F.col("job_id").alias("producer_id"), F.col("cause").alias("passed"))
        passed = producers.join(known, "producer_id").groupBy("job_id").agg(F.min("passed").alias("passed"))
        state = cut_lineage(state.select("job_id", "own_status", "cause").join(passed, "job_id", "left").select(
            "job_id", "own_status", F.least("cause", "passed").alias("cause"),
            F.coalesce(F.col("passed") < F.col("cause"), F.col("passed").isNotNull()).alias("changed")))
        if state.where("changed").isEmpty():
            break
    return state.select("job_id", "own_status", F.col("cause").isNotNull().alias("held"), F.col("cause").cast("bigint").alias("cause_job_id"))
