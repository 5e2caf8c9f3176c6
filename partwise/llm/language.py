"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier weighs
the hashed byte n-grams of a text by how much more often the languages with that
bit use them than the others do. The codeword with the smallest weighted loss
over all bits names the language; a close second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from partwise.llm.words import text_slices

#: Hashed n-grams are numbered up to this.
FEATURES = 1 << 15
#: Labelled texts that the classifiers learn from, about.
SAMPLE_TEXTS = 20_000
#: Most bits of a codeword beyond those that all ways to part few languages need.
MOST_BITS = 63
#: A lead of less than this share of probability over the second language is ambiguous.
CLEAR_LEAD = 0.2
#: N-grams beyond this number make a text's evidence no stronger.
EVIDENCE = 60

# white space, digits and signs all part words alike; A-Z count as a-z
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the hashed three bytes that end at each place of a buffer; before each text there are blanks."""
    x = _FOLD[data].astype(np.uint32)
    starts = offsets[:-1][offsets[:-1] < len(x)]

    def shifted(a: np.ndarray) -> np.ndarray:
        out = np.roll(a, 1)
        out[starts] = 32
        return out

    before = shifted(x)
    joined = x + (before << np.uint32(8)) + (shifted(before) << np.uint32(16))
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - (FEATURES.bit_length() - 1))


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` classes.

    Up to seven classes get every way to part them, more get random ways.
    """
    if n <= 7:
        ways = np.arange(1, max(1 << (n - 1), 2))
        return np.where((ways[None, :] >> np.arange(n)[:, None]) & 1, 1, -1)
    ways = np.random.default_rng(n).permuted(np.tile(np.where(np.arange(n) < n // 2, 1, -1), (MOST_BITS, 1)), axis=1)
    return np.unique(ways, axis=0).T


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and a row of n-gram weights for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for each text in a buffer."""
        found = np.minimum(ngrams(data, offsets), FEATURES - 1)
        n = np.diff(offsets)
        margins = np.zeros((len(n), len(self.weights)))
        full = n > 0
        for bit, weights in enumerate(self.weights):
            if full.any():
                margins[full, bit] = np.add.reduceat(weights[found], offsets[:-1][full], dtype=np.float64)
        margins *= (np.minimum(n, EVIDENCE) / np.maximum(n, 1))[:, None]
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None, :, :]).sum(2)
        # each pair of languages differs in about half of the bits
        likely = np.exp((loss.min(1, keepdims=True) - loss) * 2 / self.codes.shape[1])
        return likely / likely.sum(1, keepdims=True)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column("lang").to_pylist()
        for first, data, offsets in text_slices(batch.column("text")):
            found = ngrams(data, offsets)
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                total = totals.setdefault(names[first + i], np.zeros(FEATURES, np.float32))
                # a long text counts as one of EVIDENCE n-grams, so that no single one rules
                total += np.bincount(found[a:b], minlength=FEATURES) * (EVIDENCE / max(b - a, EVIDENCE))
    yield pa.RecordBatch.from_pydict({"lang": list(totals), "counts": [x.tobytes() for x in totals.values()]}, schema=pa.schema([("lang", pa.string()), ("counts", pa.binary())]))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows that lack one or have a text without a letter are ignored.

    About ``SAMPLE_TEXTS`` texts are used, chosen by a hash of the text.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    share = min(1.0, SAMPLE_TEXTS / max(rows.select("lang").count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).where(F.col("text").rlike(r"\p{L}"))
    counts: dict[str, np.ndarray] = {}
    for row in chosen.repartition(8).mapInArrow(_tally, "lang string, counts binary").toLocalIterator():
        counts[row.lang] = counts.get(row.lang, 0) + np.frombuffer(row.counts, np.float32)
    languages = sorted(counts)
    codes = codewords(len(languages)) if languages else np.zeros((0, 0))
    weights = np.zeros((codes.shape[1], FEATURES), np.float32)
    shares = np.array([counts[x] / counts[x].sum() for x in languages])
    for bit in range(codes.shape[1]):
        ones, rest = shares[codes[:, bit] > 0], shares[codes[:, bit] < 0]
        if len(ones) and len(rest):
            floor = 1e-5
            weights[bit] = np.log((ones.mean(0) + floor) / (rest.mean(0) + floor))
    return LanguageModel(languages, codes, weights)


def _identify(model: LanguageModel, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, leads = [], [], []
            for _, data, offsets in text_slices(batch.column("text")):
                if model.languages:
                    likely = model.scores(data, offsets)
                    best = likely.argmax(1)
                    names.extend(model.languages[k] for k in best.tolist())
                    top = np.sort(likely, axis=1)[:, -2:]
                    scores.extend(top[:, -1].tolist())
                    leads.extend((top[:, -1] - (top[:, 0] if top.shape[1] > 1 else 0)).tolist())
                else:
                    names.extend(["und"] * (len(offsets) - 1))
                    scores.extend([0.0] * (len(offsets) - 1))
                    leads.extend([0.0] * (len(offsets) - 1))
            lettered = batch.column("lettered").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("row"),
                pa.array([n if x else "und" for n, x in zip(names, lettered)], pa.string()),
                pa.array([s if x else 0.0 for s, x in zip(scores, lettered)], pa.float64()),
                pa.array([not x or lead < CLEAR_LEAD for lead, x in zip(leads, lettered)], pa.bool_()),
            ], schema=schema)

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of ``text`` for every row.

    Returns ``row`` (all columns as they came), ``lang_pred``, ``score`` (0 to 1)
    and ``ambiguous``. Texts that are null or have no letter get ``und``, score 0,
    and count as ambiguous, as do all texts when the model knows no language. Of
    equally likely languages the first by name is taken. A text's result depends on
    nothing but the text, so repeated rows have equal ones.
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    out = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous")).schema
    return rows.mapInArrow(_identify(model, to_arrow_schema(out)), out)
