"""Byte-pair encoding and decoding with a vocabulary of merges.

A word starts as a doubly linked list of single symbols. All neighbours that the
vocabulary can merge wait in a priority queue by the rank of their merge; the
first is merged, and its new neighbours join the queue. Entries whose symbols
have changed meanwhile are stale and skipped. Decoding puts the strings of the
vocabulary together again.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from partwise.llm.parts import PartEncoder
from partwise.llm.words import text_slices

#: Distinct words of which a worker remembers the ids.
REMEMBERED = 200_000
#: Signs that never share a word with a letter before them. "<", "|" and ">" are left out, as special tokens hold them.
_SIGNS = b".,;:!?()[]{}\"'-&$*%#=+/@~^_"


@dataclass(frozen=True)
class WordMerges:
    """Ids of symbols, and for each pair of neighbours the rank of their merge and the id it gives."""

    ids: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    end: str = ""
    known: dict[str, list[int]] = field(default_factory=dict)

    def encode(self, word: str) -> list[int]:
        """Ids of one word. Symbols outside the vocabulary are left out."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[word] = self._merge(word)
        return found

    def _merge(self, word: str) -> list[int]:
        symbols = [self.ids[s] for s in [*word[:-1], word[-1:] + self.end] if s in self.ids]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            merge = self.merges.get((symbols[left], symbols[right])) if left >= 0 <= right else None
            if merge:
                heapq.heappush(queue, (merge[0], left, symbols[left], symbols[right]))

        for i in range(n - 1):
            offer(i, i + 1)
        while queue:
            _, left, a, b = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != a or right < 0 or symbols[right] != b:
                continue  # stale: one of the two was merged with another neighbour
            symbols[left], symbols[right] = self.merges[a, b][1], -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s >= 0]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> PartEncoder:
    from tokenizers import Tokenizer

    library, settings = Tokenizer.from_str(definition), json.loads(definition)
    model = settings["model"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ids = model["vocab"]
    words = WordMerges(ids, {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}, model["end_of_word_suffix"] or "")
    special = {t["content"]: t["id"] for t in settings["added_tokens"]}
    cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def encode(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found, counts = [], []
        for part in parts:
            size, text = len(found), part.decode()
            for piece in cut.split(text) if cut else [text]:
                if piece in special:
                    found.append(special[piece])
                elif piece:
                    # how a text is normalised and cut into words is a matter of its vocabulary file
                    for word, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(piece)):
                        found.extend(words.encode(word))
            counts.append(len(found) - size)
        return np.array(found, np.uint32), np.array(counts, np.int64)

    return PartEncoder(encode, signs=_SIGNS)


def check_definition(definition: str) -> None:
    """Raise ValueError for a vocabulary file with settings that these functions do not follow."""
    settings = json.loads(definition)
    model = settings["model"]
    odd = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
    odd += [k for k in ("decoder", "post_processor") if settings.get(k)] + [k for k in ("normalizer", "pre_tokenizer") if not settings.get(k)]
    odd += [t["content"] for t in settings["added_tokens"] if t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"]]
    if model["type"] != "BPE" or odd:
        raise ValueError(f"not a plain vocabulary of merges between words: {odd or model['type']}")


def _strings(definition: str) -> dict[int, str]:
    """Vocabulary strings by id, with those of special tokens."""
    settings = json.loads(definition)
    return {i: s for s, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}


def _join(strings: dict[int, str], ids: np.ndarray) -> str:
    return " ".join(filter(None, map(strings.get, ids.tolist())))


def _encode(definition: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, strings = _encoder(definition), _strings(definition) if "decoded" in schema.names else None
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                ids, at = encoder.encode(data, offsets)
                raw = pa.py_buffer(ids.astype("<u4", copy=False).tobytes())
                stored = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((4 * at).astype(np.int32).tobytes()), raw])
                columns = [batch.column("row").slice(first, len(at) - 1), stored]
                if strings:
                    columns.append(pa.array([_join(strings, ids[a:b]) for a, b in zip(at[:-1], at[1:])], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def encode_words(docs: DataFrame, definition: str, decode: bool = False) -> DataFrame:
    """Encode ``text`` of every row by the vocabulary ``definition``, the content of a tokenizers JSON file.

    Returns ``row`` (all columns as they came, whatever their names) and ``ids``,
    as little-endian unsigned 32-bit integers. Nothing is added to a text, cut or
    filled up; the strings of special tokens in it give these tokens. Null and
    empty texts have no ids. Repeated rows stay, each with its ids. With ``decode``,
    the ids are decoded at once, as by :func:`decode_words`.
    """
    check_definition(definition)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col("text").cast("string").alias("text"))
    out = rows.select("row", F.lit(b"").alias("ids"), *[F.lit("").alias("decoded")] * decode).schema
    return rows.mapInArrow(_encode(definition, to_arrow_schema(out)), out)


def _decode(definition: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _strings(definition)
        # few rows at a time, as their ids and texts are there more than once
        for batch in (b.slice(at, 200) for b in batches for at in range(0, b.num_rows, 200)):
            texts = [_join(strings, np.frombuffer(ids or b"", "<u4")) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("ids"), pa.array(texts, pa.string())], schema=schema)

    return run


def decode_words(encoded: DataFrame, definition: str) -> DataFrame:
    """The vocabulary strings of ``ids`` for every row of ``row, ids``, as column ``decoded``.

    Vocabularies of this kind have no rule for joining, so a blank stands between
    two strings, and marks of word ends stay. Special tokens stay as well, unknown
    ids are skipped, and no ids give an empty text.
    """
    check_definition(definition)
    rows = encoded.select("row", "ids")
    out = rows.withColumn("decoded", F.lit("")).schema
    return rows.mapInArrow(_decode(definition, to_arrow_schema(out)), out)
