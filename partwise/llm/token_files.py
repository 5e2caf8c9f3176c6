"""Token ids of a corpus in compressed files that can be read document by document.

A file holds one independent zstandard frame for each document, with its ids as
little-endian unsigned 32-bit integers, then a frame with the document ids, and
ends with a seek table in the layout of the zstandard seekable format: compressed
size, size and checksum of every frame. A reader fetches the table from the end
and decompresses only the frames it needs.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partwise.llm.parts import PartEncoder
from partwise.llm.tables import stored
from partwise.llm.words import text_slices

#: Bytes of text in a file, about.
FILE_BYTES = 16 << 20

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: visible ones for themselves, others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()
#: Signs that never share a token with a letter before them. "|" is left out, as it belongs to special tokens.
_SIGNS = ".,;:!?()[]{}\"'-&$*%#=+/@~^_"


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> PartEncoder:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    tokenizer = Tokenizer.from_str(definition)

    def encode(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [p.decode() for p in parts]
        # a blank and letters are one word to the tokenizer, which its model can take without further analysis
        plain = [t[t[0] == " " :].isalpha() for t in texts]
        rest = iter(tokenizer.encode_batch([t for t, p in zip(texts, plain) if not p], add_special_tokens=False))
        ids = [[x.id for x in tokenizer.model.tokenize(part.decode("latin-1").translate(_BYTE_LETTERS))] if p else next(rest).ids for part, p in zip(parts, plain)]
        return np.fromiter((i for x in ids for i in x), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    return PartEncoder(encode, signs=_SIGNS.encode())


def pack_documents(documents: Iterable[tuple[int, bytes]]) -> bytes:
    """The bytes of a file with the given documents in turn."""
    press = zstandard.ZstdCompressor(level=1, write_checksum=False)
    frames, table, names = [], [], []

    def add(content: bytes) -> None:
        frames.append(press.compress(content))
        table.append(_ENTRY.pack(len(frames[-1]), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    for name, content in documents:
        names.append(name)
        add(content)
    add(np.array(names, "<i8").tobytes())
    tail = b"".join(table) + _FOOTER.pack(len(table), 0x80, _SEEKABLE)
    return b"".join([*frames, struct.pack("<II", _SKIPPABLE, len(tail)), tail])


def read_documents(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """Document, place of its first id in the file, and its ids as bytes; all or only the ``wanted`` ones.

    A frame that does not match its checksum raises ValueError.
    """
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        size = file.size()
        count, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        length = count * _ENTRY.size
        table = np.frombuffer(file.read_at(length, size - _FOOTER.size - length), "<u4").reshape(-1, 3).astype(np.int64)
        places, firsts = np.r_[0, np.cumsum(table[:, 0])], np.r_[0, np.cumsum(table[:, 1] // 4)]
        whole = file.read_at(int(places[-1]), 0) if wanted is None else None
        unpack = zstandard.ZstdDecompressor()

        def frame(i: int) -> bytes:
            at, n = int(places[i]), int(table[i, 0])
            content = unpack.decompress(whole[at : at + n] if whole else file.read_at(n, at))
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != table[i, 2]:
                raise ValueError(f"frame {i} of {path} is damaged")
            return content

        for i, doc in enumerate(np.frombuffer(frame(count - 1), "<i8").tolist()):
            if wanted is None or doc in wanted:
                yield doc, int(firsts[i]), frame(i)


_FILES = pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("docs", pa.int64()), ("tokens", pa.int64())])


def _write(definition: str, folder: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def save(documents: list[tuple[int, bytes]]) -> pa.RecordBatch:
        system, root = fs.FileSystem.from_uri(folder)
        # tried again after a failure, a task writes another file, and the list has only the one that counts
        name = f"ids-{uuid.uuid4().hex}.zst"
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{name}", compression=None) as file:
            file.write(pack_documents(documents))
        tokens = sum(len(x) for _, x in documents) // 4
        return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_doc": documents[0][0], "docs": len(documents), "tokens": tokens}], schema=_FILES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, documents, held = _encoder(definition), [], 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, data, offsets in text_slices(batch.column("text")):
                ids, at = encoder.encode(data, offsets)
                raw = ids.astype("<u4", copy=False)
                documents.extend((names[first + i], raw[a:b].tobytes() + end) for i, (a, b) in enumerate(zip(at[:-1], at[1:])))
                held += len(data)
                if held >= 2 * FILE_BYTES:
                    yield save(documents)
                    documents, held = [], 0
        if documents:
            yield save(documents)

    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Write the ids of all texts below ``folder``, in ascending order of doc_id over all files.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``folder`` must be a
    place that pyarrow can write from every executor: a shared disk, HDFS or an
    object store. Every document ends with ``end_id``, so a null or empty text has
    one id. Rows without a doc_id are left out; rows that repeat one stand side by
    side. Returns the list of files: ``path, first_doc, docs, tokens, start``, the
    last being the number of ids in all files before it.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(total // FILE_BYTES + 1, "doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(_write(Path(tokenizer_file).read_text(), folder, end_id), "path string, first_doc long, docs long, tokens long"), "token_files")
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long")))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id, start`` (ids of all documents before it), ``ids`` as stored bytes."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, held = [], 0
                for doc, place, ids in read_documents(row["path"]):
                    found.append({"doc_id": doc, "start": row["start"] + place, "ids": ids})
                    held += len(ids)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema=schema)
                        found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    return files.select("path", "start").repartition(max(files.count(), 1)).mapInArrow(run, "doc_id long, start long, ids binary")
