"""Ready-made text jobs: each takes (spark, data_dir) and reads whole tables of that folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.decontaminate import benchmark_passages
from partwise.llm.html_text import learn_layouts, main_text
from partwise.llm.language import identify_languages, learn_languages
from partwise.llm.near_copies import near_copy_groups
from partwise.llm.repeats import remove_repeats
from partwise.llm.source_divergence import source_divergence
from partwise.llm.tables import read_input
from partwise.llm.token_counts import count_tokens
from partwise.llm.token_files import read_token_files, write_token_files
from partwise.llm.top_products import scaled, top_products
from partwise.llm.toxicity import learn_toxicity, score_toxicity
from partwise.llm.unigram import encode_pieces, load_model
from partwise.llm.word_bpe import encode_words
from partwise.session import scratch_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, by checksum of the id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents by two-word shingles: size, group and which document stays."""
    return near_copy_groups(read_input(spark, data_dir, "documents"), width=2, percent=80)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier document has."""
    found = remove_repeats(read_input(spark, data_dir, "documents").select("doc_id", "text"), length=50)
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items, and which items these are."""
    found = benchmark_passages(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"), width=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in SentencePiece tokens, and whether it exceeds 4,096; starts with an empty cache."""
    cache = scratch_path(spark, "token_counts")
    return count_tokens(read_input(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), cache, limit=4096)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list place, length and checksum of each."""
    folder = scratch_path(spark, "token_ids")
    files = write_token_files(read_input(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = read_input(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("row.doc_id", "lang_pred", "score", "ambiguous").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of two thirds of them."""
    docs = read_input(spark, data_dir, "documents")
    model = learn_toxicity(docs.select("doc_id", "text"), read_input(spark, data_dir, "labels").where(~held_out()))
    found = score_toxicity(docs.select("doc_id", "text"), model).select("row.doc_id", "score", "n_terms")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_terms")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram pieces of each document, and whether decoding them gives back its text."""
    model = load_model(tokenizer_file("piece_bpe_32k.model"))
    found = encode_pieces(read_input(spark, data_dir, "documents").select("doc_id", "text"), model, verify=True)
    return found.select("row.doc_id", "ids", F.size("ids").alias("n_tokens"), "restored")


def merged_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair tokens of each document with word ends marked: number, ids and decoded text as digests."""
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    found = encode_words(read_input(spark, data_dir, "documents").select("doc_id", "text"), definition, decode=True)
    return found.select(
        "row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabulary of each source is from that of every other, and the terms that set it apart."""
    return source_divergence(read_input(spark, data_dir, "documents"), least_docs=3, top_terms=200)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others, exactly."""
    vectors = read_input(spark, data_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, by a network trained on some of them."""
    pages = read_input(spark, data_dir, "pages")
    return main_text(pages, learn_layouts(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
