"""SentencePiece encoding and decoding by a unigram model.

The pieces lie in a double-array trie over bytes. All pieces that begin at any
byte of many words are looked up together, and the Viterbi algorithm picks the
best way through each word, all words in step. A byte that no piece covers falls
back to a piece of its own, so every text can be encoded and decoded exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from partwise.llm.parts import PartEncoder
from partwise.llm.words import text_slices

#: What marks the blank before a word in a vocabulary file. Texts keep their blanks as they are.
MARKER = "▁"
#: How much less likely than the rarest piece a character without a piece is, as a logarithm.
BYTE_PENALTY = 10.0


@dataclass(frozen=True)
class Trie:
    """Double-array trie: from node ``s``, byte ``b`` leads to ``base[s] + b`` if ``check`` has ``s`` there."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @staticmethod
    def build(pieces: dict[bytes, int]) -> Trie:
        children: dict[bytes, list[int]] = {b"": []}
        for word in pieces:
            for n in range(len(word), 0, -1):
                known = word[: n - 1] in children
                children.setdefault(word[: n - 1], []).append(word[n - 1])
                children.setdefault(word[:n], [])
                if known:
                    break
        size = 4 * len(children) + 1024
        base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        free = bytearray(b"\x01") * size
        free[0] = 0
        nodes, lowest = {b"": 0}, 1
        queue = [b""]
        for prefix in queue:
            own = sorted(set(children[prefix]))
            if not own:
                continue
            while not free[lowest]:
                lowest += 1
            at = lowest
            while True:
                start = at - own[0]
                if start >= 0 and all(free[start + b] for b in own):
                    break
                at = free.index(1, at + 1)
            node = nodes[prefix]
            base[node] = start
            for b in own:
                free[start + b] = 0
                check[start + b] = node
                word = prefix + bytes([b])
                nodes[word] = start + b
                piece[start + b] = pieces.get(word, -1)
                queue.append(word)
        return Trie(base, check, piece)


@dataclass(frozen=True)
class UnigramModel:
    """Pieces as bytes by id, the log score of each, the ids of single bytes, and the trie."""

    pieces: list[bytes]
    scores: np.ndarray
    bytes_from: int
    trie: Trie

    def segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the most likely pieces of all words in turn, and the number for each word."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        starts = ends - [len(w) for w in words]
        limit = np.repeat(ends, ends - starts)
        every = np.arange(len(data))
        # edges between places: every byte by itself, then all pieces of two or more steps through the trie
        sources, sizes, ids = [every], [np.ones(len(data), np.int64)], [data.astype(np.int64) + self.bytes_from]
        place, node, size = every, np.zeros(len(data), np.int64), 0
        while len(place):
            step = self.trie.base[node] + data[place + size]
            good = self.trie.check[step] == node
            place, node, size = place[good], step[good], size + 1
            whole = self.trie.piece[node] >= 0
            sources.append(place[whole])
            sizes.append(np.full(int(whole.sum()), size))
            ids.append(self.trie.piece[node[whole]].astype(np.int64))
            more = place + size < limit[place]
            place, node = place[more], node[more]
        source, size, piece = np.concatenate(sources), np.concatenate(sizes), np.concatenate(ids)
        word_start = np.repeat(starts, ends - starts)
        depth = source + size - word_start[source]
        order = np.argsort(depth, kind="stable")
        source, target, piece = source[order], (source + size)[order], piece[order]
        # a word's end is the next one's start, so places are told apart by the byte before them
        best, back = np.full(len(data), -np.inf), np.zeros(len(data), np.int64)
        score = self.scores[piece]
        cuts = np.r_[0, np.flatnonzero(np.diff(depth[order])) + 1, len(order)] if len(order) else np.zeros(1, np.int64)
        inner = source > word_start[source]
        for a, b in zip(cuts[:-1], cuts[1:]):
            total = score[a:b] + np.where(inner[a:b], best[source[a:b] - 1], 0)
            last = target[a:b] - 1
            np.maximum.at(best, last, total)
            won = total == best[last]
            # of equal ways the longest piece wins, as it comes last
            back[last[won]] = np.flatnonzero(won) + a
        which, at, steps = np.flatnonzero(ends > starts), (ends - 1)[ends > starts], []
        while len(which):
            edge = back[at]
            steps.append((which, piece[edge]))
            more = inner[edge]
            which, at = which[more], source[edge][more] - 1
        if not steps:
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        owner, found = (np.concatenate(x)[::-1] for x in zip(*steps))
        order = np.argsort(owner, kind="stable")
        return found[order].astype(np.uint32), np.bincount(owner, minlength=len(words))

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a list of ids, without the blank that encoding puts before it."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))[1:]


@functools.lru_cache(maxsize=2)
def load_model(model_file: str) -> UnigramModel:
    """Pieces of a SentencePiece vocabulary with byte fallback, and their log scores.

    A vocabulary of ranked merges has whole numbers in place of log scores. Its pieces
    are in order of frequency, and the k-th gets the score of Zipf's law, -log(k + 1).
    """
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    n = source.get_piece_size()
    first_byte = source.piece_to_id("<0x00>")
    pieces, scores, known = [b""] * n, np.full(n, -np.inf), {}
    for i in range(n):
        if source.is_byte(i):
            pieces[i] = bytes([i - first_byte])
        elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
            pieces[i] = source.id_to_piece(i).replace(MARKER, " ").encode()
            known[pieces[i]] = i
            scores[i] = source.get_score(i)
    ids = np.fromiter(known.values(), np.int64, len(known))
    if (scores[ids] == np.rint(scores[ids])).all():
        scores[ids] = -np.log(np.arange(len(ids)) + 2)
    # a character without a piece costs the same whatever its number of bytes; those after its first are free
    scores[first_byte : first_byte + 256] = scores[ids].min(initial=0) - BYTE_PENALTY
    scores[first_byte + 0x80 : first_byte + 0xC0] = 0
    return UnigramModel(pieces, scores, first_byte, Trie.build(known))


def _encode(model: UnigramModel, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PartEncoder(model.segment)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                ids, at = encoder.encode(data, offsets)
                n = len(offsets) - 1
                columns = [batch.column("row").slice(first, n), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))]
                if len(schema) > 2:
                    raw = data.tobytes()
                    columns.append(pa.array([a == b or model.decode(ids[a:b]) == raw[i + 1 : j] for a, b, i, j in zip(at[:-1], at[1:], offsets[:-1], offsets[1:])], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def encode_pieces(docs: DataFrame, model: UnigramModel, verify: bool = False) -> DataFrame:
    """Encode ``text`` of every row: ``row`` (all columns as they came) and ``ids``.

    As usual for such models, a blank is put before the text. Null and empty texts
    have no ids. With ``verify``, the ids are decoded at once and ``restored`` says
    whether that gave back the text.
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.when(text != "", F.concat(F.lit(" "), text)).alias("text"))
    out = rows.select("row", F.array(F.lit(0)).alias("ids"), *[F.lit(True).alias("restored")] * verify).schema
    return rows.mapInArrow(_encode(model, to_arrow_schema(out)), out)


def _decode(model: UnigramModel, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # few rows at a time, as their ids and texts are there more than once
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            ids = batch.column("ids").fill_null([])
            flat, at = ids.flatten().to_numpy(), np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
            texts = [model.decode(flat[a:b]).decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("ids"), pa.array(texts, pa.string())], schema=schema)

    return run


def decode_pieces(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """The text of ``ids`` for every row of ``row, ids``, as column ``decoded``.

    Null and empty lists give an empty text; bytes that are no UTF-8 are replaced.
    """
    rows = encoded.select("row", "ids")
    out = rows.withColumn("decoded", F.lit("")).schema
    return rows.mapInArrow(_decode(model, to_arrow_schema(out)), out)
