"""Clean a document corpus stage by stage and encode what is left.

Every stage takes all rows that the one before it kept and returns the columns of
``documents``, but for the last, which adds the encoded text. Each result is
written to the shared scratch folder, so a lost executor costs one stage at most.
Rows with a null text, lang or source are taken like others: a null text is in no
language and goes in the first stage. Repeated rows go with the near copies, if they
have ids of their own. Further columns stay as they are; an empty table gives one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.decontaminate import benchmark_passages
from partwise.llm.jobs import tokenizer_file
from partwise.llm.language import identify_languages, learn_languages
from partwise.llm.near_copies import near_copy_groups
from partwise.llm.repeats import remove_repeats
from partwise.llm.tables import prepare, read_input, stored
from partwise.llm.unigram import encode_pieces, load_model

#: Bytes of the shortest passage that is cut where it repeats: longer than a common line or phrase.
PASSAGE_BYTES = 120


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled documents have: without a letter, or with no likely candidate."""
    prepare(spark)
    found = identify_languages(docs, learn_languages(docs))
    return found.where((F.col("lang_pred") != "und") & ~(F.col("ambiguous") & (F.col("score") < 0.4))).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-equal documents, keep the one with the smallest doc_id."""
    prepare(spark)
    others = near_copy_groups(docs, width=5, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document with nothing else goes."""
    prepare(spark)
    found = remove_repeats(docs, length=PASSAGE_BYTES, with_text=True).where((F.trim("kept") != "") | (F.col("n_removed") == 0))
    fresh = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return found.select(*(fresh[c].alias(c) if c in fresh else F.col("row")[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item; shorter items mark no document."""
    found = benchmark_passages(docs, read_input(spark, sf_dir, "benchmark"), width=10)
    return found.where(~F.exists("spans", lambda s: s["end_word"] - s["first_word"] >= 10)).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text, their number, and whether they decode to the same text.

    Columns that had these names before are replaced.
    """
    prepare(spark)
    model = load_model(tokenizer_file("piece_bpe_32k.model"))
    added = {"ids": F.col("ids"), "n_tokens": F.size("ids"), "restored": F.col("restored")}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return encode_pieces(docs, model, verify=True).select(*kept, *(value.alias(name) for name, value in added.items()))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
