"""How the words of each source differ from those of the other sources of its language.

Only terms that enough documents have are compared. They are found by refining
byte prefixes: the documents of short prefixes are counted first, prefixes in too
few documents are discarded, and only the others are looked at twice as long,
until whole terms remain. A discarded prefix takes all its terms with it, since
none of them can be in more documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partwise.llm.tables import stored
from partwise.llm.words import byte_table, lower_ascii, text_slices, word_spans

#: Bytes of the shortest prefixes; each level has twice as many as the one before.
SHORTEST = 4
#: Bytes of text that a task counts together.
RUN_BYTES = 16 << 20
#: Shares are parts of this whole, so that all arithmetic is on integers.
WHOLE = 1_000_000_000

_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
_TALLY = pa.schema([("lang", pa.string()), ("source", pa.string()), ("level", pa.int32()), ("term", pa.binary()), ("whole", pa.bool_()), ("n", pa.int64())])


def _grouped(keys: np.ndarray, amounts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and how often each occurs or its sum of ``amounts``."""
    if amounts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(amounts[order], first) if len(keys) else amounts


def _tally_run(langs: pa.Array, sources: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Occurrences of whole terms by source, and documents with each prefix by language, of some texts."""
    lowered = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, _LETTERS)
    if not len(starts):
        return
    # all words in turn, without what lies between them
    letters, at = lowered[_LETTERS[data]], np.r_[0, np.cumsum(ends - starts)].astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at.tobytes()), pa.py_buffer(letters.tobytes())]).dictionary_encode()
    terms = words.dictionary
    n_terms, sizes = len(terms), pc.binary_length(terms).to_numpy()
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pairs, times = _grouped(doc * n_terms + words.indices.to_numpy().astype(np.int64))
    doc, term = np.divmod(pairs, n_terms)
    langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
    lang, source = (x.indices.to_numpy().astype(np.int64) for x in (langs, sources))

    def rows(groups, n, names, level, whole, by_source):
        group, name = np.divmod(groups, len(names))
        own_lang, own_source = np.divmod(group, len(sources.dictionary)) if by_source else (group, None)
        return pa.RecordBatch.from_arrays([
            langs.dictionary.take(pa.array(own_lang)), sources.dictionary.take(pa.array(own_source)) if by_source else pa.nulls(len(n), pa.string()),
            pa.array(np.full(len(n), level, np.int32)), names.take(pa.array(name)).cast(pa.binary()), pa.array(np.full(len(n), whole)), pa.array(n.astype(np.int64))], schema=_TALLY)

    groups, n = _grouped((lang * len(sources.dictionary) + source)[doc] * n_terms + term, times)
    yield rows(groups, n, terms, 0, True, True)
    level, length, longest = 0, SHORTEST, int(sizes.max())
    while True:
        ending = (sizes <= length) & ((sizes > length // 2) | (level == 0))
        some = ending[term]
        groups, n = _grouped(lang[doc[some]] * n_terms + term[some])
        yield rows(groups, n, terms, level, True, False)
        if longest <= length:
            return
        some = (sizes > length)[term]
        prefixes = pc.binary_slice(terms, 0, length).dictionary_encode()
        prefix, count = prefixes.indices.to_numpy().astype(np.int64), len(prefixes.dictionary)
        # a document counts once for a prefix, however many of its terms begin with it
        seen = np.unique(doc[some] * count + prefix[term[some]])
        groups, n = _grouped(lang[seen // count] * count + seen % count)
        yield rows(groups, n, prefixes.dictionary, level, False, False)
        level, length = level + 1, 2 * length


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def count():
        table = pa.Table.from_batches(held).combine_chunks()
        langs, sources = (table.column(c).combine_chunks() for c in ("lang", "source"))
        for first, data, offsets in text_slices(table.column("text"), RUN_BYTES + (RUN_BYTES >> 1)):
            n = len(offsets) - 1
            yield from _tally_run(langs.slice(first, n), sources.slice(first, n), data, offsets)

    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= RUN_BYTES:
            yield from count()
            held, size = [], 0
    if held:
        yield from count()


def _frequent(tally: DataFrame, least: int) -> DataFrame:
    """``lang, term`` of all terms in ``least`` documents of a language or more, level by level."""
    found, open_prefixes, level, length = [], None, 0, SHORTEST
    while True:
        rows = tally.where(F.col("source").isNull() & (F.col("level") == level)).select("lang", "term", "whole", "n")
        if open_prefixes is not None:
            rows = rows.withColumn("prefix", F.substring("term", 1, length // 2)).join(open_prefixes, ["lang", "prefix"], "left_semi")
        # few prefixes of a level stay, and the next level starts from a table of them
        frequent = stored(rows.groupBy("lang", "term", "whole").agg(F.sum("n").alias("docs")).where(F.col("docs") >= least), "prefixes")
        found.append(frequent.where("whole").select("lang", "term"))
        open_prefixes = frequent.where("not whole").select("lang", F.col("term").alias("prefix"))
        if open_prefixes.isEmpty():
            return reduce(DataFrame.unionAll, found)
        level, length = level + 1, 2 * length


def _share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in all occurrences, in parts of WHOLE, rounded down and never zero."""
    amount = (n + 1).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", amount, (total + kept).cast("decimal(20,0)")) + 1


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the divergence between any two sources over many terms; one row for each source and language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, shares = np.array(batch.column("lang").to_pylist(), object), batch.column("shares")
        for lang in set(langs):
            mine = shares.filter(pa.array(langs == lang))
            p = mine.flatten().to_numpy().reshape(len(mine), -1)
            total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
            for i in range(p.shape[1]):
                total[i] += ((p[:, i : i + 1] - p) ** 2 // p).sum(axis=0)
    for lang, total in sums.items():
        yield pa.RecordBatch.from_pylist([{"lang": lang, "place": i, "sums": row} for i, row in enumerate(total.tolist())],
                                         schema=pa.schema([("lang", pa.string()), ("place", pa.int32()), ("sums", pa.list_(pa.int64()))]))


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the terms of every source with those of each other source and of the whole language.

    Takes ``lang, source, text``; nulls count as empty, other columns are ignored,
    and every row is a document of its own. Terms are runs of letters and of
    characters beyond ASCII, with A-Z in lower case; a language keeps those in at
    least ``least_docs`` of its documents. Each source's share of a term is
    smoothed by one occurrence. Returns ``lang, source, part, item, value, rank``:
    in part ``pair`` every other source of the language with the sum of
    ``(p - q)**2 / q`` over all kept terms, p and q being the shares in the source
    and in the other one; in part ``term`` the ``top_terms`` terms that a source
    uses most beyond their share q in the language. Equal values are ranked by
    item. A source without terms is compared like any other; a language without
    kept terms has pairs of value 0, and an empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    tally = stored(texts.mapInArrow(_tally, "lang string, source string, level int, term binary, whole boolean, n long"), "terms")
    kept = stored(_frequent(tally, least_docs), "kept_terms")
    # summed before it is joined, a frequent term has one row for each source
    counts = tally.where(F.col("source").isNotNull()).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    counts = stored(counts.join(kept, ["lang", "term"], "left_semi"), "term_counts")

    own = texts.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("own_total")), ["lang", "source"], "left")
    langs = own.groupBy("lang").agg(F.coalesce(F.sum("own_total"), F.lit(0)).alias("lang_total")).join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left")
    sources = stored(own.join(langs, "lang").na.fill(0, ["own_total", "kept"]), "sources")

    by_term = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source")), "by_term")
    p, q = F.col("p"), F.col("q")
    terms = counts.join(by_term.select("lang", "term", "lang_n"), ["lang", "term"]).join(sources, ["lang", "source"])
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                         _share(F.col("n"), F.col("own_total"), F.col("kept")).alias("p"), _share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("q"))
    terms = terms.where(p > q).select("lang", "source", "part", "item", F.call_function("div", (p - q) * (p - q), q).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    # one row for each language, as long as its list of sources; the result holds the square of that
    listed = sources.groupBy("lang", "kept").agg(F.sort_array(F.collect_list(F.struct("source", "own_total"))).alias("all"))
    shares = by_term.join(listed, "lang").select("lang", F.transform("all", lambda s: _share(
        F.coalesce(F.try_element_at("by_source", s["source"]), F.lit(0)), s["own_total"], F.col("kept"))).alias("shares"))
    sums = shares.mapInArrow(_pair_sums, "lang string, place int, sums array<long>")
    sums = sums.select("lang", "place", F.posexplode("sums").alias("other", "value")).groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    names = listed.select("lang", F.posexplode("all").alias("place", "s")).select("lang", "place", F.col("s.source").alias("source"))
    others = names.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = names.join(others, "lang").where(F.col("place") != F.col("other")).join(sums, ["lang", "place", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return ranked.unionByName(pairs.withColumn("rank", F.row_number().over(order)))
