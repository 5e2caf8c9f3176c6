"""Token counts with a cache keyed by digests of the content and of the tokenizer.

Only texts whose digest has no stored count are encoded, each once however many
documents share it. The new counts are appended to the cache, and the result is
read from there.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.llm.words import text_slices

CACHE = "content binary, tokenizer binary, n_tokens long"
_COUNTED = pa.schema([("content", pa.binary()), ("tokenizer", pa.binary()), ("n_tokens", pa.int64())])


@functools.lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _count(model: bytes, version: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        for batch in batches:
            texts, counts = batch.column("text"), []
            for first, _, offsets in text_slices(texts):
                some = texts.slice(first, len(offsets) - 1).to_pylist()
                counts.extend(map(len, processor.encode(some, num_threads=1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([version] * len(counts), pa.binary()), pa.array(counts, pa.int64())], schema=_COUNTED)

    return run


def count_tokens(docs: DataFrame, model_file: str, cache: str, limit: int = 4096) -> DataFrame:
    """Tokens of every text by the SentencePiece model in ``model_file``, without begin or end marks.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``cache`` is the
    folder of a Parquet table that is made when missing and grows by what is new.
    Returns for every row ``doc_id, n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``, whether there are more than ``limit``. Null texts count as
    empty, with no token. Repeated rows and null ids stay as they are.
    """
    spark = docs.sparkSession
    model = Path(model_file).read_bytes()
    version = hashlib.sha256(model).digest()
    # an empty write makes the table, and adds nothing to one that exists
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"))
    missing = keyed.select("content", "text").join(_counts(spark, cache, version), "content", "left_anti")
    once = missing.groupBy("content").agg(F.first("text").alias("text"))
    once.mapInArrow(_count(model, version), CACHE).write.mode("append").parquet(cache)
    found = keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")).join(_counts(spark, cache, version), "content")
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _counts(spark, cache: str, version: bytes) -> DataFrame:
    """Stored counts of one tokenizer. Two runs may have added the same text."""
    table = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == F.lit(version))
    return table.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
