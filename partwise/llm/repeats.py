"""Removal of passages that repeat across documents, by prefix-free parsing.

A rolling hash over ``TRIGGER`` bytes picks one trigger in every string of
``length`` bytes, the place of its smallest hash. Neighbouring strings with one
trigger form a phrase. The trigger depends on the string alone, so equal strings
lie at equal places of phrases with equal triggers, wherever they occur. The
corpus thus becomes a dictionary of distinct phrases and a parse, the list of
their places, which is about a sixteenth as long as the text.

* Equal phrases: every place but those in the first document is a repeat.
* Distinct phrases around one trigger may share only some of their strings. The
  sorted suffixes of these dictionary entries bring equal strings together.
  Phrases overlap by ``length`` - 1 bytes, so a suffix never has to be followed
  into the next phrase of the parse to compare ``length`` bytes.
* A common line gives one trigger a phrase in every document that has it. The
  strings of such phrases are compared by hash instead, dealt out over many tasks.

Places travel as packed arrays, a row for many of them. Within a batch of texts
a phrase is sent once for its first document, so a passage that most documents
share does not gather its places in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partwise.llm.tables import stored
from partwise.llm.words import powers, prefix_hash, span_hash, text_slices

#: Bytes of a trigger: long enough to be rare in unrelated texts.
TRIGGER = 20
#: Bytes of text whose places share a bucket, and whose phrases are gathered before they are sent.
BUCKET_BYTES = 8 << 20
#: Bytes of texts that are parsed together, and of the longest piece of one text.
TOGETHER, PIECE = 1 << 19, 4 << 20
#: Bytes of suffixes that are sorted together; a trigger with more has its strings dealt out.
SUFFIX_BYTES = 32 << 20

#: Arrays of places, packed: document, first byte, bytes; for phrases also trigger and phrase hash or the bytes.
PACKED = "docs binary, starts binary, sizes binary, triggers binary, phrases binary"
_KINDS = {"docs": np.int64, "starts": np.uint32, "sizes": np.uint8, "triggers": np.uint32, "phrases": np.uint64}


def phrases_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of the texts in a buffer: first byte, bytes, trigger, hash.

    Texts shorter than ``length`` have none.
    """
    n, width = len(data), length - TRIGGER + 1
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.uint64)
    prefix = prefix_hash(data)
    rolling = (prefix[TRIGGER:] - prefix[:-TRIGGER]) * powers(n)[1][: n - TRIGGER + 1]
    rolling ^= rolling >> np.uint64(32)
    rolling *= np.uint64(0xD6E8FEB86659FD93)
    place = np.uint64((1 << 24) - 1)
    least = (rolling & ~place) | np.arange(len(rolling), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    trigger = (least & place).astype(np.int64)
    inside = np.ones(len(trigger) + 1, bool)
    inside[-1] = False
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[max(a, b - length + 1) : b] = False
    new = inside[:-1].copy()
    new[1:] &= (trigger[1:] != trigger[:-1]) | ~inside[:-2]
    starts = np.flatnonzero(new)
    last = inside[:-1].copy()
    last[:-1] &= (trigger[1:] != trigger[:-1]) | ~inside[1:-1]
    ends = np.flatnonzero(last) + length
    return starts, ends - starts, (rolling[trigger[starts]] >> np.uint64(32)).astype(np.uint32), span_hash(prefix, starts, ends)


def _earlier(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Smallest document of each row's key."""
    order = np.lexsort((docs, keys))
    new = np.r_[True, keys[order][1:] != keys[order][:-1]][: len(order)]
    least = np.empty_like(docs)
    least[order] = docs[order][new][np.cumsum(new) - 1]
    return least


def _pack(group: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, list]:
    """One row for each value of ``group``, with each column's values as bytes."""
    order = np.argsort(group, kind="stable")
    values = group[order]
    cuts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)
    ends = np.r_[cuts[1:], len(values)]
    out: dict[str, list] = {"bucket": values[cuts].tolist()}
    for name, kind in _KINDS.items():
        if name in columns:
            sorted_column = np.ascontiguousarray(columns[name][order], columns[name].dtype if columns[name].ndim > 1 else kind)
            out[name] = [sorted_column[a:b].tobytes() for a, b in zip(cuts, ends)]
        else:
            out[name] = [None] * len(cuts)
    return out


def _unpack(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(n).to_pylist()), _KINDS[n]) for n in names]


_PACKED_SCHEMA = pa.schema([("bucket", pa.int64())] + [(n, pa.binary()) for n in _KINDS])


def _table(*packed: dict[str, list]) -> pa.Table:
    return pa.table({n: [x for rows in packed for x in rows[n]] for n in _PACKED_SCHEMA.names}, schema=_PACKED_SCHEMA)


def _strings(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every string of ``length`` bytes in phrases of these sizes: number of the phrase, and place in it."""
    count = sizes.astype(np.int64) - length + 1
    return np.repeat(np.arange(len(sizes)), count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def _parse(length: int, buckets: int):
    """Parse texts; send phrases to the bucket of their trigger, and repeats found on the way as places."""

    def send(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        docs, starts, sizes, triggers, phrases = (np.concatenate(x) for x in zip(*parts))
        again = docs > _earlier(phrases, docs)
        known = _pack(docs[again] % buckets, {"docs": docs[again], "starts": starts[again], "sizes": sizes[again]})
        first = ~again
        asked = _pack(triggers[first].astype(np.int64) % buckets, {
            "docs": docs[first], "starts": starts[first], "sizes": sizes[first], "triggers": triggers[first], "phrases": phrases[first]})
        for rows in (known, asked):
            if rows["bucket"]:
                yield pa.RecordBatch.from_pydict(rows, schema=_PACKED_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in text_slices(batch.column(1), TOGETHER):
                # a long text has a slice of its own; its pieces overlap, so no string is lost
                several = len(offsets) > 2
                for at in [0] if several else range(0, len(data), PIECE):
                    piece = data if several else data[at : at + PIECE + length - 1]
                    inner = offsets if several else np.array([0, len(piece)])
                    starts, sizes, triggers, phrases = phrases_of(piece, inner, length)
                    row = np.searchsorted(inner, starts, "right") - 1
                    parts.append((ids[first + row], starts - inner[row] + at, sizes, triggers, phrases))
                    held += len(piece)
                    if held >= BUCKET_BYTES:
                        yield from send(parts)
                        parts, held = [], 0
        if parts:
            yield from send(parts)

    return run


def _compare_phrases(buckets: int, most: int):
    """Places of repeated phrases, and those phrases that share a trigger with different ones.

    The latter come with the number of parts that their trigger's strings are dealt
    out to, one for every ``most`` phrases.
    """

    def run(table: pa.Table) -> pa.Table:
        known = table.filter(table.column("phrases").is_null())
        docs, starts, sizes = _unpack(known, "docs", "starts", "sizes")
        rest = table.filter(table.column("phrases").is_valid())
        own, begin, size, triggers, phrases = _unpack(rest, "docs", "starts", "sizes", "triggers", "phrases")
        again = own > _earlier(phrases, own)
        found = _pack(np.r_[docs, own[again]] % buckets, {
            "docs": np.r_[docs, own[again]], "starts": np.r_[starts, begin[again]], "sizes": np.r_[sizes, size[again]]})
        own, begin, size, triggers, phrases = (x[~again] for x in (own, begin, size, triggers, phrases))
        order = np.lexsort((own, triggers))
        new = np.flatnonzero(np.r_[True, triggers[order][1:] != triggers[order][:-1]][: len(order)])
        ends = np.r_[new[1:], len(order)].astype(int)[: len(new)]
        shared, parts = np.zeros(len(order), bool), np.ones(len(order), np.uint64)
        if len(new):
            parts[order] = np.repeat(-(-(ends - new) // most), ends - new)
            shared[order] = np.repeat(own[order][new] != own[order][ends - 1], ends - new)
        asked = _pack(own[shared] % buckets, {"docs": own[shared], "starts": begin[shared], "sizes": size[shared], "triggers": triggers[shared], "phrases": parts[shared]})
        return _table(found, asked)

    return run


def _texts_by_id(texts: pa.Table) -> dict[int, bytes]:
    return dict(zip(texts.column("doc_id").to_pylist(), texts.column("text").cast(pa.binary()).to_pylist()))


def _deal_out(entries: np.ndarray, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, triggers: np.ndarray, parts: np.ndarray, length: int, buckets: int) -> Iterator[dict[str, list]]:
    """Hashes of the strings in phrases, each for its first document here, and the places of the others as repeats."""
    entry, shift = _strings(sizes, length)
    at = entry * entries.shape[1] + shift
    hashes = span_hash(prefix_hash(entries.ravel()), at, at + length)
    docs, starts = docs[entry], starts[entry] + shift.astype(np.uint32)
    again = docs > _earlier(hashes, docs)
    first, size = ~again, np.full(len(docs), length, np.uint8)
    yield _pack(docs[again] % buckets, {"docs": docs[again], "starts": starts[again], "sizes": size[again]})
    part = (hashes >> np.uint64(32)) % parts[entry]
    bucket = (triggers[entry].astype(np.int64) + part.astype(np.int64)) % buckets
    yield _pack(bucket[first], {"docs": docs[first], "starts": starts[first], "sizes": size[first], "phrases": hashes[first]})


def _dictionary(length: int, buckets: int, room: int, most: int):
    """The bytes of the phrases that are asked for, sent to the bucket of their trigger, or their strings dealt out."""

    def run(texts: pa.Table, asked: pa.Table) -> pa.Table:
        docs, starts, sizes, triggers, parts = _unpack(asked, "docs", "starts", "sizes", "triggers", "phrases")
        entries = np.zeros((len(docs), room), np.uint8)
        if len(docs):
            by_id = _texts_by_id(texts)
            for i, (doc, a, n) in enumerate(zip(docs.tolist(), starts.tolist(), sizes.tolist())):
                found = by_id[doc][a : a + n]
                entries[i, : len(found)] = np.frombuffer(found, np.uint8)
        one, common = parts == 1, np.flatnonzero(parts > 1)
        rows = [_pack(triggers[one].astype(np.int64) % buckets, {"docs": docs[one], "starts": starts[one], "sizes": sizes[one], "triggers": triggers[one], "phrases": entries[one]})]
        for at in range(0, len(common), most):
            some = common[at : at + most]
            rows += _deal_out(*(x[some] for x in (entries, docs, starts, sizes, triggers, parts)), length, buckets)
        return _table(*rows)

    return run


def _compare_suffixes(length: int, buckets: int, room: int, most: int):
    """Sort the suffixes of dictionary entries and find strings that an earlier document has too.

    Strings that were dealt out are compared by hash; repeats found before pass through.
    """

    def run(table: pa.Table) -> pa.Table:
        single = table.filter(table.column("triggers").is_null())
        found = [tuple(_unpack(single.filter(single.column("phrases").is_null()), "docs", "starts", "sizes"))]
        *places, hashes = _unpack(single.filter(single.column("phrases").is_valid()), "docs", "starts", "sizes", "phrases")
        again = places[0] > _earlier(hashes, places[0])
        found.append(tuple(x[again] for x in places))
        table = table.filter(table.column("triggers").is_valid())
        docs, starts, sizes, triggers = _unpack(table, "docs", "starts", "sizes", "triggers")
        entries = np.frombuffer(b"".join(table.column("phrases").to_pylist()), np.uint8).reshape(-1, room)
        order = np.argsort(triggers, kind="stable")
        in_order = triggers[order]
        at = 0
        while at < len(order):
            # some hundred thousand suffixes at a time, without parting a trigger
            end = int(np.searchsorted(in_order, in_order[min(at + most, len(order)) - 1], "right"))
            some = order[at:end]
            at = end
            entry, shift = _strings(sizes[some], length)
            entry = some[entry]
            suffixes = np.lib.stride_tricks.sliding_window_view(entries, length, axis=1)[entry, shift]
            suffixes = np.ascontiguousarray(suffixes).view(f"S{length}").ravel()
            ranked = np.argsort(suffixes, kind="stable")
            rank = np.empty(len(ranked), np.int64)
            rank[ranked] = np.cumsum(np.r_[False, suffixes[ranked][1:] != suffixes[ranked][:-1]])
            again = docs[entry] > _earlier(rank, docs[entry])
            found.append((docs[entry[again]], starts[entry[again]] + shift[again].astype(np.uint32), np.full(int(again.sum()), length, np.uint8)))
        docs, starts, sizes = (np.concatenate(x) for x in zip(*found))
        return pa.table(_pack(docs % buckets, {"docs": docs, "starts": starts, "sizes": sizes}), schema=_PACKED_SCHEMA)

    return run


_RESULT = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("spans", pa.list_(pa.int64())), ("kept", pa.string())]


def _cut(with_text: bool):
    """Join a document's places into runs and take them out of its text."""

    def run(texts: pa.Table, places: pa.Table) -> pa.Table:
        docs, starts, sizes = _unpack(places, "docs", "starts", "sizes")
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order].astype(np.int64)
        ends = starts + sizes[order]
        rows = []
        for doc, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").cast(pa.binary()).to_pylist()):
            text = text or b""
            a, b = np.searchsorted(docs, [doc, doc + 1]) if len(docs) else (0, 0)
            begin, reach = starts[a:b], np.minimum(np.maximum.accumulate(ends[a:b]), len(text))
            new = np.flatnonzero(np.r_[True, begin[1:] > reach[:-1]][: b - a])
            begin, reach = begin[new], reach[np.r_[new[1:], b - a].astype(int) - 1] if b > a else reach
            cuts = np.stack([begin, reach], 1).ravel().tolist()
            kept = b"".join(text[i:j] for i, j in zip([0, *cuts[1::2]], [*cuts[::2], len(text)]))
            rows.append((len(text), len(text) - len(kept), len(begin), hashlib.sha256(kept).hexdigest(), cuts, kept.decode("utf-8", "ignore") if with_text else None))
        columns = zip(*rows) if rows else [()] * len(_RESULT)
        return pa.table([texts.column("row"), *(pa.array(x, kind) for x, (_, kind) in zip(columns, _RESULT))], ["row", *(n for n, _ in _RESULT)])

    return run


def remove_repeats(docs: DataFrame, length: int = 50, with_text: bool = False) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts in a document with a smaller doc_id.

    Texts are compared as UTF-8 bytes as they came in, and no string crosses
    documents. Returns for every row ``row`` (its columns but ``text``), ``n_bytes,
    n_removed, n_spans``, the checksum ``kept_sha256`` of what is left, the removed
    runs ``spans`` (first byte and end of each in turn) and, with ``with_text``, the
    remaining text ``kept``, without characters that were cut in two.

    A null text counts as empty. Rows without a doc_id have no place in the order,
    so nothing is cut from them or because of them. Rows that repeat a doc_id count as one document: what is cut
    from one of them is cut from all. ``length`` must be 40 to 127.
    """
    if not 2 * TRIGGER <= length <= 127:
        raise ValueError(f"length must be 40 to 127, not {length}")
    room = 2 * length - TRIGGER
    nameless = (1 << 63) - 1
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(nameless))
    row = F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row")
    texts = docs.select(doc_id.alias("doc_id"), F.col("text").cast("string").alias("text"), row)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES * 2 + 1
    most = max(SUFFIX_BYTES // (length * (length - TRIGGER + 1)), 1)
    packed = f"bucket long, {PACKED}"
    parse = texts.where(F.col("doc_id") != nameless).select("doc_id", "text").mapInArrow(_parse(length, buckets), packed)
    places = stored(parse.groupBy("bucket").applyInArrow(_compare_phrases(buckets, most), packed), "repeat_places")

    # both joins below read one shuffle of the texts
    grouped = texts.withColumn("bucket", F.pmod("doc_id", F.lit(buckets))).groupBy("bucket")
    asked = places.where("triggers is not null").groupBy("bucket")
    entries = grouped.cogroup(asked).applyInArrow(_dictionary(length, buckets, room, most), packed)
    partial = entries.groupBy("bucket").applyInArrow(_compare_suffixes(length, buckets, room, most), packed)
    every = places.where("triggers is null").union(partial).groupBy("bucket")
    kinds = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>, kept string"
    return grouped.cogroup(every).applyInArrow(_cut(with_text), StructType([texts.schema["row"], *StructType.fromDDL(kinds)]))
