import re

import numpy as np
import pytest

from partwise.llm import near_copies
from partwise.llm.components import connected_components


def plain_groups(rows, width, percent):
    """Compare all pairs of sets and follow the links."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


@pytest.mark.parametrize("width, block, hubs", [(2, 512, 32), (5, 512, 32), (2, 6, 1)])
def test_groups_equal_a_comparison_of_all_pairs(made_docs, monkeypatch, width, block, hubs):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "HUBS", hubs)
    rows = [(r.doc_id, r.text) for r in made_docs.collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copy_groups(made_docs, width, 80).collect()}
    assert found == plain_groups(rows, width, 80)


def test_no_documents_and_no_ids(spark, no_docs):
    assert near_copies.near_copy_groups(no_docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (None, "g")], "doc_id long, text string")
    found = sorted(map(str, near_copies.near_copy_groups(docs).select("doc_id", "component_id", "kept").collect()))
    assert found == sorted(["Row(doc_id=5, component_id=5, kept=True)"] * 2 + ["Row(doc_id=None, component_id=5, kept=True)", "Row(doc_id=None, component_id=None, kept=True)"])


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100 + i: 100 for i in range(40)} | {200: 200, 201: 200}


def test_pairs_are_found_through_an_outlier():
    base = np.arange(100, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    shifted = [np.sort(base[i : i + 80]) for i in (0, 5, 10, 15)]
    links = near_copies.linked_pairs(shifted, 80)
    assert len(links) == 3
