import hashlib
import random

import numpy as np
import pytest

from partwise.llm import repeats


def plainly_cut(rows, length):
    """Remember where every string was first seen, document by document."""
    first, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), []
        for i in range(len(data) - length + 1):
            if first.setdefault(data[i : i + length], doc) < doc:
                own.append(i)
        for i in own:
            gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = [r for r in bytes(gone).split(b"\0") if r]
        out[doc] = (len(data), sum(gone), len(runs), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore"))
    return out


@pytest.mark.parametrize("length, together, piece, bucket", [(50, repeats.TOGETHER, repeats.PIECE, repeats.BUCKET_BYTES), (40, 1, 700, 3000), (127, 2000, 5000, 1000)])
def test_cut_bytes_equal_a_plain_search(made_docs, monkeypatch, length, together, piece, bucket):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    monkeypatch.setattr(repeats, "PIECE", piece)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket)
    found = repeats.remove_repeats(made_docs, length, with_text=True)
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, r.kept) for r in found.collect()}
    assert got == plainly_cut([(r.doc_id, r.text) for r in made_docs.collect()], length)


@pytest.mark.parametrize("length, suffix_bytes, bucket", [(50, 1, 3000), (120, 100_000, 20_000)])
def test_strings_around_a_common_line_are_dealt_out(spark, monkeypatch, length, suffix_bytes, bucket):
    chance = random.Random(6)
    # made-up texts that share a line, and some of them also what stands beside it
    beside = ["".join(chance.choices("abcdefgh ", k=90)) for _ in range(20)]
    line = "All rights reserved, and this line is in every one of them.\n"
    texts = ["".join(chance.choices("abcdefgh ", k=90)) + chance.choice(beside)[-i % 60 :] + line + chance.choice(beside)[: i % 80] + str(i) * 30 for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    crowded = spark.sparkContext.accumulator(0)
    compare = repeats._compare_suffixes

    def measured(*settings):
        run = compare(*settings)

        def measure(table):
            triggers = np.frombuffer(b"".join(x or b"" for x in table.column("triggers").to_pylist()), np.uint32)
            crowded.add(int((np.unique(triggers, return_counts=True)[1] > 100).sum()))
            return run(table)

        return measure

    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket)
    monkeypatch.setattr(repeats, "SUFFIX_BYTES", suffix_bytes, raising=False)
    monkeypatch.setattr(repeats, "_compare_suffixes", measured)
    found = repeats.remove_repeats(docs, length, with_text=True)
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, r.kept) for r in found.collect()}
    assert got == plainly_cut(list(enumerate(texts)), length)
    assert crowded.value == 0


def test_runs_of_one_letter_and_periods(spark):
    # made-up texts in which every place looks like many others
    rows = [(1, "a" * 200), (2, "b" + "a" * 120 + "b"), (3, "ab" * 70), (4, "x" + "ab" * 60), (5, "é" * 80), (6, "é" * 90)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 50)
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found.collect()}
    assert got == {k: v[:4] for k, v in plainly_cut(rows, 50).items()}


def test_missing_ids_and_no_rows(spark, no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0
    text = "the very same words in all of these rows, more than fifty bytes of them"
    rows = [(None, text), (None, text), (1, text), (2, text), (2, text)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.row.doc_id or 0, r.n_removed) for r in found.collect()) == [(0, 0), (0, 0), (1, 0), (2, len(text)), (2, len(text))]


def test_length_must_hold_a_trigger():
    with pytest.raises(ValueError):
        repeats.remove_repeats(None, 10)
