"""Graph traversals against a brute-force computation on a small made-up job graph."""

from __future__ import annotations

from collections import deque

from partwise.plans import graph as G

JOBS = "job_id bigint, target_table string, sources array<struct<source_table: string, key_names: array<string>, lag: int>>"

# Edges target <- sources; includes a two-table cycle, a self-loop and a shared target.
GRAPH = [
    (1, "sot.a", ["raw.x", "raw.y"]),
    (2, " SOT.B", ["sot.a"]),
    (3, "sot.c", ["sot.b", "raw.x"]),
    (4, "sot.d", ["sot.e"]),
    (5, "sot.e", ["sot.d"]),
    (6, "sot.f", ["sot.f"]),
    (7, "sot.g", ["sot.d"]),
    (8, "sot.a", ["raw.z"]),
]

def _jobs(spark):
    rows = [(j, t, [(s, ["anomesdia"], 0) for s in srcs]) for j, t, srcs in GRAPH]
    return spark.createDataFrame(rows, JOBS)

def _edges():
    edges = {}
    for _, t, srcs in GRAPH:
        edges.setdefault(t.strip().lower(), set()).update(s.strip().lower() for s in srcs)
    return edges

def _closure():
    edges = _edges()
    out = {}
    for start in edges:
        seen, queue = {}, deque([(s, 1) for s in edges[start]])
        while queue:
            node, hops = queue.popleft()
            if node in seen:
                continue
            seen[node] = hops
            queue.extend((n, hops + 1) for n in edges.get(node, ()))
        for node, hops in seen.items():
            out[(start, node)] = hops
    return out

def test_upstream_closure_matches_bfs(spark):
    got = {(r.target_table, r.upstream_table): r.hops for r in G.upstream_closure(_jobs(spark)).collect()}
    assert got == _closure()

def test_downstream_impact_counts_jobs(spark):
    got = {(r.source_table, r.affected_table): (r.hops, r.n_jobs) for r in G.downstream_impact(_jobs(spark)).collect()}
    assert got[("raw.z", "sot.c")] == (3, 1)
    assert got[("raw.x", "sot.a")] == (1, 2)
    assert len(got) == len(_closure())

def test_cycles_and_levels(spark):
    cycles = {r.table_name: r.cycle_size for r in G.dependency_cycles(_jobs(spark)).collect()}
    assert cycles == {"sot.d": 2, "sot.e": 2, "sot.f": 1}
    levels = {r.job_id: r.level for r in G.job_dependency_levels(_jobs(spark)).collect()}
    assert levels == {1: 0, 8: 0, 2: 1, 3: 2, 4: None, 5: None, 6: None, 7: None}

def test_gate_cascade_holds_downstream(spark):
    verdicts = spark.createDataFrame(
        [(1, "APPROVED"), (2, "APPROVED"), (3, "APPROVED"), (4, "APPROVED"), (5, "APPROVED"), (6, "APPROVED"), (7, "APPROVED"), (8, "BLOCKED")],
        "job_id bigint, status string",
    )
    got = {r.job_id: (r.held, r.cause_job_id) for r in G.gate_cascade(_jobs(spark), verdicts).collect()}
    assert got[8] == (True, 8)
    assert got[1] == (False, None)
    assert got[2] == (True, 8) and got[3] == (True, 8)
    assert got[7] == (False, None)
