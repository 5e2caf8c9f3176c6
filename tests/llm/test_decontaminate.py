import random
import re

import numpy as np

from partwise.llm import decontaminate
from partwise.llm.fm_index import FMIndex, suffix_order


def test_index_finds_every_place():
    random.seed(2)
    for top, n in ((1, 50), (3, 400), (40, 300), (2, 1), (5, 0)):
        symbols = np.array([random.randint(0, top) for _ in range(n)], np.int64)
        text = symbols.tolist()
        assert suffix_order(symbols).tolist() == sorted(range(n), key=lambda i: text[i:])
        phrases = np.zeros((30, 4), np.int64)
        lengths = np.array([random.randint(1, 4) for _ in range(30)])
        for row, k in zip(phrases, lengths):
            row[4 - k :] = [random.randint(0, top) for _ in range(k)]
        row, at = FMIndex(symbols, top).search(phrases, lengths)
        want = [(i, p) for i, k in enumerate(lengths) for p in range(n - k + 1) if text[p : p + k] == phrases[i, 4 - k :].tolist()]
        assert sorted(zip(row.tolist(), at.tolist())) == want


def plainly_found(docs, items, width):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, text in items:
        words = split(text)
        for i in range(max(len(words) - width + 1, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + width]), set()).add(name)
    out = {}
    for doc, text in docs:
        words, hit, names = split(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= owners
        out[doc] = (len(words), len(hit), sorted(names))
    return out


def test_spans_equal_a_plain_search(spark, made_docs, monkeypatch):
    docs = [(r.doc_id, r.text) for r in made_docs.collect()]
    long = max((t for _, t in docs if t), key=len)
    some = [t for _, t in docs if t and len(t.split()) > 20]
    items = [("b", " ".join(long.split()[500:530])), ("a", some[2].upper().replace(" ", ", ")), ("c", some[2]), ("c", some[5][10:200]), ("short", "ONE!"), ("none", None), ("mark", "?!"), (None, some[1])]
    table = spark.createDataFrame(items, "item_id string, text string")
    want = plainly_found(docs, [i for i in items if i[0]], 10)
    for size in (decontaminate.BLOCK_BYTES, 100):
        # small blocks make several passes over the documents
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = decontaminate.benchmark_passages(made_docs, table, 10).collect()
        assert {r.row.doc_id: (r.n_words, sum(s.end_word - s.first_word for s in r.spans), r.item_ids) for r in found} == want
        texts = dict(docs)
        for r in found:
            for s in r.spans:
                cut = (texts[r.row.doc_id] or "").encode()[s.first_byte : s.end_byte].decode()
                assert len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", cut.lower())) == s.end_word - s.first_word


def test_no_rows_on_either_side(spark, no_docs, made_docs):
    empty = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.benchmark_passages(no_docs, empty).count() == 0
    assert decontaminate.benchmark_passages(made_docs, empty).where("size(spans) > 0").count() == 0
