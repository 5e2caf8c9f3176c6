"""Toxicity by a weighted lexicon.

Look-alike letters and digits are folded first, then an Aho-Corasick automaton
finds all terms of the lexicon at the start of words in one pass. The weights of
the terms found, without those inside an exception phrase, are divided by the
length of the text, and a logistic curve turns the density into a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from partwise.llm.words import text_slices

#: Labelled texts that a lexicon is learned from, about.
SAMPLE_TEXTS = 20_000
#: Letters of the shortest and the longest term that is learned.
SHORTEST, LONGEST = 4, 12
#: Log-likelihood ratio from which a term counts as typical of toxic texts.
EVIDENCE = 25.0
#: Clean texts with a phrase from which it counts as harmless, if toxic texts lack it.
HARMLESS = 3

# letters of other scripts that look like Latin ones, digits and signs that stand for letters
_ALIKE = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "һ": "h", "ԁ": "d",
          "α": "a", "ο": "o", "ι": "i", "ρ": "p", "ν": "v", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_ALIKE |= {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
_INVISIBLE = "­​‌‍⁠﻿"


def folded(text: Column) -> Column:
    """Lower case with look-alikes as plain letters and without invisible characters."""
    return F.translate(F.lower(text), "".join(_ALIKE) + _INVISIBLE, "".join(_ALIKE.values()))


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with weights, exception phrases, and the curve from density to score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = 0.0

    def densities(self, texts: Iterable[str]) -> Iterator[tuple[float, int]]:
        """Weight per thousand characters on a log scale, and number of terms, of folded texts."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        for term, weight in self.terms.items():
            automaton.add_word(term, (len(term), weight))
        if len(automaton):
            automaton.make_automaton()
        for text in texts:
            found, safe = [], []
            for end, (n, weight) in automaton.iter(text) if len(automaton) else ():
                start = end + 1 - n
                if start and text[start - 1].isalpha():
                    continue
                if weight is None:
                    safe.append((start, end))
                else:
                    found.append((start, end, weight))
            if safe:
                found = [x for x in found if not any(a <= x[0] and x[1] <= b for a, b in safe)]
            yield float(np.log1p(1000 * sum(w for *_, w in found) / max(len(text), 1))), len(found)

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * density + self.offset)))


def _likelihood_ratio(toxic: Column, clean: Column, share: float) -> Column:
    """Twice the log-likelihood gained by a term's own share of toxic texts over the common one."""
    def gain(part: Column, expected: float) -> Column:
        return F.when(part > 0, part * F.log(part / ((toxic + clean) * expected))).otherwise(0.0)

    return 2 * (gain(toxic, share) + gain(clean, 1 - share))


def _lexicon(texts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Word beginnings that are typical of toxic texts, each as long as it can be without missing many."""
    words = texts.select("toxic", F.explode(F.array_distinct(F.split("text", r"[^\p{L}]+"))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).where(F.length("word") >= SHORTEST)
    starts = counts.select("t", "c", F.explode(F.transform(
        F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST))), lambda n: F.substring("word", 1, n))).alias("term"))
    often = starts.groupBy("term").agg(F.sum("t").alias("t"), F.sum("c").alias("c")).where((F.col("t") >= 3) & (F.col("t") / toxic > 10 * F.col("c") / max(clean, 1)))
    # a sample of texts has few terms with so much evidence
    found = often.where(_likelihood_ratio(F.col("t"), F.col("c"), toxic / (toxic + clean)) >= EVIDENCE).toPandas()
    rows = {r.term: (r.t, r.c) for r in found.itertuples()}
    longer = {term[:-1] for term, (t, _) in rows.items() if term[:-1] in rows and t >= 0.9 * rows[term[:-1]][0]}
    terms = {x: v for x, v in rows.items() if x not in longer}
    return {x: float(np.log((t + 0.5) / (toxic + 1) * (clean + 1) / (c + 0.5))) for x, (t, c) in terms.items() if not any(x[:n] in terms for n in range(SHORTEST, len(x)))}


def _neighbours() -> Column:
    """Pairs ``a, b`` of neighbouring words of ``text``; the last word has none after it."""
    words = F.split("text", r"[^\p{L}]+")
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"))


def _harmless_phrases(texts: DataFrame, terms: Iterable[str]) -> tuple[str, ...]:
    """Pairs of neighbouring words with a term in them that clean texts have and toxic ones do not."""
    if not terms:
        return ()
    pairs = texts.select("toxic", F.explode(F.array_distinct(F.transform(_neighbours(), lambda p: F.concat_ws(" ", p["a"], p["b"])))).alias("phrase"))
    counts = pairs.where(F.col("phrase").rlike(r"(^| )(" + "|".join(sorted(terms)) + ")")).groupBy("phrase").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    return tuple(sorted(r.phrase for r in counts.where((F.col("t") == 0) & (F.col("n") >= HARMLESS)).collect()))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, matched by doc_id.

    About ``SAMPLE_TEXTS`` labelled rows are used. Near copies count once, so that
    they do not make their words look typical: of texts with the same smallest hash
    over all pairs of words, one is taken. A common header rarely has that pair, so
    texts that share one still count. Exception phrases are learned as
    well: pairs of words that hold a term and stand in clean texts only. Without
    toxic texts the lexicon is empty and every score low.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").distinct()
    share = min(1.0, SAMPLE_TEXTS / max(known.count(), 1))
    # so few rows may be sent to every task
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    texts = docs.select("doc_id", F.col("text").cast("string")).where("text is not null").join(chosen, "doc_id").select("toxic", folded(F.col("text")).alias("text"))
    alike = F.array_min(F.transform(_neighbours(), lambda p: F.xxhash64(p["a"], p["b"])))
    texts = texts.groupBy(alike.alias("alike")).agg(F.min_by(F.struct("toxic", "text"), F.xxhash64("text")).alias("one")).select("one.*").persist()
    try:
        clean, toxic = (texts.where(F.col("toxic") == k).count() for k in (0, 1))
        if not toxic:
            return ToxicityModel({}, offset=-5.0)
        terms = _lexicon(texts, toxic, clean)
        model = ToxicityModel(terms, _harmless_phrases(texts, terms))
        seen = texts.select(F.col("toxic").alias("row"), "text").mapInArrow(_measure(model, None), "row int, density double, score double, n_terms long").toPandas()
        return ToxicityModel(model.terms, model.exceptions, *_logistic(seen.density.to_numpy(), seen.row.to_numpy()))
    finally:
        texts.unpersist()


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits best, with a weak pull towards 0."""
    rows, fit = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2) * 0.05, rows.T @ (y - p) - 0.05 * fit)
        fit += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(fit[0]), float(fit[1])


def _measure(model: ToxicityModel, schema: pa.Schema | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text"), []
            for first, _, offsets in text_slices(texts):
                found.extend(model.densities(texts.slice(first, len(offsets) - 1).to_pylist()))
            density = np.array([x for x, _ in found], float)
            columns = [batch.column("row"), pa.array(density), pa.array(model.score(density)), pa.array([n for _, n in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema) if schema else pa.RecordBatch.from_arrays(columns, names=["row", "density", "score", "n_terms"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score ``text`` of every row.

    Returns ``row`` (all columns as they came), ``density``, ``score`` (0 to 1) and
    ``n_terms``, the number of terms that count. Null texts count as empty, and
    repeated rows stay, with equal scores.
    """
    text = F.coalesce(folded(F.col("text").cast("string")), F.lit(""))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), text.alias("text"))
    out = rows.select("row", F.lit(0.0).alias("density"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_terms")).schema
    return rows.mapInArrow(_measure(model, to_arrow_schema(out)), out)
