"""Find passages of benchmark items in training documents.

Each task splits its documents into shards and builds an FM-index over the words
of a shard. All phrases of the benchmark are searched in it at once, and their
places are merged into spans. The items are streamed through the driver in
blocks of bounded size; the documents pass through one search for each block and
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from partwise.llm.fm_index import FMIndex
from partwise.llm.words import PLAIN_WORDS, lower_ascii, prefix_hash, span_hash, text_slices, word_spans

#: Bytes of benchmark text that a task searches for at once.
BLOCK_BYTES = 1 << 20
#: Bytes of training text that share an index.
SHARD_BYTES = 1 << 20


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, PLAIN_WORDS)
    return starts, ends, first, span_hash(prefix_hash(data), starts, ends)


class Phrases:
    """The distinct windows of a block of items, as symbols of a common vocabulary."""

    def __init__(self, items: list[tuple[str, str | None]], width: int) -> None:
        rows, owners = [], []
        self.names = [name for name, _ in items]
        for first, data, offsets in text_slices(pa.array([text for _, text in items], pa.string())):
            _, _, word, hashes = _words(data, offsets)
            for i, (a, b) in enumerate(zip(word[:-1], word[1:])):
                for at in range(a, max(b - width, a) + 1) if b > a else ():
                    rows.append(hashes[at : min(at + width, b)])
                    owners.append(first + i)
        self.vocabulary = np.unique(np.concatenate(rows)) if rows else np.zeros(0, np.uint64)
        windows = np.zeros((len(rows), width), np.int64)
        for i, row in enumerate(rows):
            windows[i, width - len(row) :] = np.searchsorted(self.vocabulary, row) + 1
        # a window may belong to several items
        self.windows, which = np.unique(windows, axis=0, return_inverse=True) if rows else (windows, np.zeros(0, int))
        self.lengths = (self.windows > 0).sum(1)
        order = np.argsort(which.ravel(), kind="stable")
        self.owners = np.array(owners, np.int64)[order]
        self.owner_ends = np.cumsum(np.bincount(which.ravel(), minlength=len(self.windows)))

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """The number of each word in the vocabulary, from 1; other words are 0."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)


def search_shard(phrases: Phrases, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences in a shard: first word, words, and row of the phrase. No phrase crosses documents."""
    symbols = np.insert(phrases.symbols(words), first[1:-1], 0)
    places = np.insert(np.arange(len(words)), first[1:-1], -1)
    # one of several words that no phrase has is enough to part what stands around it
    keep = (symbols > 0) | np.r_[True, symbols[:-1] > 0][: len(symbols)]
    symbols, places = symbols[keep], places[keep]
    row, at = FMIndex(symbols, len(phrases.vocabulary)).search(phrases.windows, phrases.lengths)
    return places[at], phrases.lengths[row], row


def _search(phrases: Phrases, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, names = [], batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist()
            for offset, data, offsets in text_slices(batch.column("text"), SHARD_BYTES):
                starts, ends, first, words = _words(data, offsets)
                counts.extend(np.diff(first).tolist())
                at, length, row = search_shard(phrases, words, first)
                doc = np.searchsorted(first, at, "right") - 1
                for i in np.unique(doc).tolist():
                    own = doc == i
                    base = int(offsets[i])
                    found = {phrases.names[k] for r in np.unique(row[own]).tolist() for k in phrases.owners[phrases.owner_ends[r - 1] if r else 0 : phrases.owner_ends[r]].tolist()}
                    names[offset + i] = sorted(found.union(names[offset + i]))
                    covered = np.zeros(int(first[i + 1] - first[i]) + 1, np.int64)
                    np.add.at(covered, at[own] - first[i], 1)
                    np.add.at(covered, at[own] + length[own] - first[i], -1)
                    for s in spans[offset + i]:
                        covered[s["first_word"]] += 1
                        covered[s["end_word"]] -= 1
                    inside = np.r_[0, np.cumsum(covered) > 0]
                    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist()
                    spans[offset + i] = [
                        {"first_word": a, "end_word": b, "first_byte": int(starts[first[i] + a]) - base, "end_byte": int(ends[first[i] + b - 1]) - base}
                        for a, b in edges]
            columns = {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, schema.field("spans").type), "item_ids": pa.array(names, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([columns[n] if n in columns else batch.column(n) for n in schema.names], schema=schema)

    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    block, held = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null").toLocalIterator():
        block.append((name, text))
        held += len(text or "")
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    yield block


SPANS = "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"


def benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Places in ``docs`` of any ``width`` consecutive words of an item, or of a whole shorter item.

    Takes ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text`` of
    the items. Words are runs of letters, digits and characters beyond ASCII, with
    A-Z in lower case. Returns for every row ``row`` (all of its columns as they
    came), ``n_words``, ``spans`` (merged, in words and in bytes of the text) and
    ``item_ids`` (sorted as strings). Null texts have no word; items without a
    word or an id are found nowhere. Repeated items and documents each count.
    """
    found = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() as {SPANS})").alias("spans"), F.expr("cast(array() as array<string>)").alias("item_ids"))
    for block in _blocks(items):
        found = found.mapInArrow(_search(Phrases(block, width), to_arrow_schema(found.schema)), found.schema)
    return found.drop("text")
