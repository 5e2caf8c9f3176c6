"""Near-duplicate documents by MinHash.

A document is its set of distinct word shingles. Documents with equal sets form
a class that goes on as one. Many universal hash functions give each set a
signature of minima; bands of the signature are bucket keys, and sets that share
a bucket are chained to the bucket's smallest document. The connected components
of these chains hold every candidate pair. Inside a component, signatures are
compared first and likely pairs are confirmed on the full sets.

A component larger than a block is split: every block also gets a few hubs, which
join the blocks of a large group of copies. What is still apart afterwards is
compared with all of its component, so no link is lost and no task holds more
than a block and a chunk of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.llm.components import connected_components
from partwise.llm.tables import stored
from partwise.llm.words import SPACED_WORDS, lower_ascii, mix, prefix_hash, span_hash, text_slices, word_spans

#: Rows of a signature in a band, and bands. Two sets of similarity 0.8 share no band once in 30,000 times.
BAND_ROWS, BANDS = 5, 26
#: Documents compared with one another in one task.
BLOCK = 512
#: Documents of a large component that are compared with all of its blocks.
HUBS = 32

_random = np.random.default_rng(97)
_FACTORS = (_random.integers(1, 1 << 32, BAND_ROWS * BANDS, dtype=np.uint32) | np.uint32(1))[:, None]
_OFFSETS = _random.integers(0, 1 << 32, BAND_ROWS * BANDS, dtype=np.uint32)[:, None]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``width`` make one shingle."""
    for _, data, offsets in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, first = word_spans(data, offsets, SPACED_WORDS)
        words = span_hash(prefix_hash(data), starts, ends)
        joined = words
        for k in range(1, width):
            joined = mix(joined[: len(words) - k] * np.uint64(3) + words[k:]) if len(words) > k else words[:0]
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                found = np.sort(joined[a : b - width + 1])
                yield found[np.r_[True, found[1:] != found[:-1]]]
            elif b > a:
                yield np.frombuffer(hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest(), np.uint64)
            else:
                yield words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima of all hash functions over a set that is not empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 512):
        np.minimum(least, (_FACTORS * values[i : i + 512] + _OFFSETS).min(1), out=least)
    return least


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    rows = signatures.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for r in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + rows[:, :, r])
    return keys.view(np.int64)


def _profiles(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("buckets", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                if len(found):
                    signatures.append(signature(found))
            keys = _band_keys(np.array(signatures, np.uint32)).ravel() if signatures else np.zeros(0, np.int64)
            ends = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) > 0) * BANDS]).astype(np.int32)
            buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), buckets], schema=schema)

    return run


def linked_pairs(sets: list[np.ndarray], percent: int, sought: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Confirmed pairs that connect the sets as all pairs of at least ``percent`` similarity would.

    Likely pairs come first; a pair whose ends are connected already is skipped.
    ``sought`` marks sets of which every pair must have one.
    """
    signatures = np.array([signature(s) for s in sets], np.uint32)
    # four standard errors below the threshold
    share = percent / 100
    least = (share - 4 * (share * (1 - share) / len(_FACTORS)) ** 0.5) * len(_FACTORS)
    lefts, rights, scores = [], [], []
    for i in range(len(sets) - 1):
        equal = (signatures[i + 1 :] == signatures[i]).sum(1)
        likely = equal >= least
        if sought is not None and not sought[i]:
            likely &= sought[i + 1 :]
        found = np.flatnonzero(likely)
        lefts.append(np.full(len(found), i))
        rights.append(found + i + 1)
        scores.append(equal[found])
    if not lefts:
        return []
    order = np.argsort(-np.concatenate(scores), kind="stable")
    left, right = np.concatenate(lefts)[order], np.concatenate(rights)[order]
    group, links = np.arange(len(sets)), []
    while len(left):
        apart = group[left] != group[right]
        left, right = left[apart], right[apart]
        for i, j in zip(left[:2000].tolist(), right[:2000].tolist()):
            if group[i] != group[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    group[group == group[j]] = group[i]
                    links.append((i, j))
        left, right = left[2000:], right[2000:]
    return links


def _links(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        u, v = [], []
        if len(ids) > 1:
            sought = table.column("sought").to_numpy(zero_copy_only=False)
            sets = list(shingle_sets(table.column("text"), width))
            for i, j in linked_pairs(sets, percent, None if sought.all() else sought):
                u.append(ids[i])
                v.append(ids[j])
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are split at
    ASCII white space, with A-Z in lower case. Returns ``doc_id, n_shingles,
    component_id, kept`` for every row: the number of distinct shingles, the
    smallest doc_id that can be reached over links, and whether that is the
    document itself. Texts that are null or hold no word have no shingle and are
    linked with nothing. Rows with one doc_id and different texts are compared as
    one document each and share a component. A null doc_id is never a component's
    name; where no other exists, component_id is null and the row is kept.
    """
    profiles = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _profiles(width), "doc_id long, n_shingles long, set_id binary, buckets array<long>"), "shingle_profiles")
    classes = profiles.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "buckets")).alias("one")).select("set_id", "one.*")
    classes = stored(classes, "shingle_classes")

    members = classes.select("doc_id", F.explode("buckets").alias("bucket"))
    heads = members.groupBy("bucket").agg(F.min("doc_id").alias("v"), F.count("*").alias("n")).where("n > 1")
    chains = members.join(heads, "bucket").select(F.col("doc_id").alias("u"), "v")
    candidates = connected_components(chains)

    sizes = candidates.groupBy("root").agg(F.count("*").alias("size"))
    placed = candidates.join(sizes, "root").select(
        F.col("node").alias("doc_id"), "root", F.ceil(F.col("size") / BLOCK).alias("blocks"),
        (F.pmod(F.xxhash64("node", F.lit(1)), F.col("size")) < HUBS).alias("hub"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(placed, "doc_id")
    texts = stored(texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")), "near_copy_texts")

    first = texts.select("doc_id", "text", "root", F.lit(True).alias("sought"), F.explode(
        F.when(F.col("hub") & (F.col("blocks") > 1), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))).alias("block"))
    links = stored(first.groupBy("root", "block").applyInArrow(_links(width, percent), "u long, v long"), "near_copy_links")
    links = links.union(_links_across_blocks(texts, links, width, percent))

    groups = connected_components(links)
    # equal sets follow their class, and rows of one doc_id follow that document
    reached = classes.join(groups, F.col("doc_id") == F.col("node"), "left").select("set_id", F.coalesce("root", "doc_id").alias("component_id"))
    found = profiles.drop("buckets").join(reached, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _links_across_blocks(texts: DataFrame, links: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between parts of a component that its blocks and hubs have left apart.

    Of two such parts one is not the largest, so it is enough to compare the
    documents outside the largest part with all others.
    """
    large = texts.where("blocks > 1")
    if large.isEmpty():
        return links.limit(0)
    ids = large.select("doc_id", "root").distinct()
    inner = connected_components(links.join(ids.select(F.col("doc_id").alias("u")), "u", "left_semi")).withColumnRenamed("root", "part")
    parts = ids.join(inner, F.col("doc_id") == F.col("node"), "left").select("doc_id", "root", F.coalesce("part", "doc_id").alias("part"))
    counts = parts.groupBy("root", "part").agg(F.count("*").alias("n"))
    largest = counts.groupBy("root").agg(F.max_by("part", F.struct("n", "part")).alias("main"), (F.sum("n") - F.max("n")).alias("rest")).where("rest > 0")
    apart = stored(parts.join(largest, "root").select(
        "doc_id", (F.col("part") != F.col("main")).alias("sought"), F.ceil(F.col("rest") / BLOCK).alias("chunks")), "near_copy_parts")
    rows = large.join(apart, "doc_id").select("doc_id", "text", "root", "sought", "blocks", "block", "chunks", F.pmod(F.xxhash64("doc_id", F.lit(2)), "chunks").alias("chunk"))

    def upto(n: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    theirs = rows.where("not sought").select("doc_id", "text", "root", "sought", "block", upto("chunks").alias("chunk"))
    # a sought document meets the sought ones of every chunk through its own block
    own = rows.where("sought").select("doc_id", "text", "root", F.lit(False).alias("sought"), "block", upto("chunks").alias("chunk"))
    sought = rows.where("sought").select("doc_id", "text", "root", "sought", upto("blocks").alias("block"), "chunk")
    return theirs.union(own).union(sought).groupBy("root", "block", "chunk").applyInArrow(_links(width, percent), "u long, v long")
