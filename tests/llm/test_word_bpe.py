"""Merged words against the tokenizers library, over odd texts of many kinds."""

import hashlib
import random

import pytest

from partwise.llm import jobs, word_bpe

# made-up texts that mix scripts, signs, white space of all kinds and special tokens
SAMPLES = ["a", " ", "\n\n a  B", "don't STOP, we'LL go: now!", "ΑΣ ΣΑΣ. Σ", "İstanbul ǅ ß", "ab<|endoftext|>cd <|endoftext|> e<|ENDOFTEXT|><|startoftext|>",
           "x́ ́y ≠ .́ éé", "12,5% of 3.000 $ ½ ٣", "你好 мир 한국  é　z\x85q\x1cr", "a\x00b", "''s 'tis'", "🙂🙂 <|>|"]


def made_texts(n):
    random.seed(n)
    pieces = [*"aébÑ×÷.,'!| \n\t-<1Σ", "  ", " the", "'s", "'RE", " ", "　", "\r\n", "ation", "<|endoftext|>", "<|startoftext|", "🙂", "ß", "́", "̸", "="]
    return SAMPLES + ["".join(random.choices(pieces, k=random.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def definition(tokenizers):
    with open(f"{tokenizers}/word_bpe_49k.json") as file:
        return file.read()


def expected(definition, text):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_ids_and_texts_are_those_of_the_library(spark, definition):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    texts = [*made_texts(1500), None, "", "long words " * 20_000, "x" * 5000, "SAME", "SAME"]
    docs = spark.createDataFrame([(i, t, b"x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids binary, decoded string").repartition(3)
    rows = word_bpe.decode_words(word_bpe.encode_words(docs, definition), definition).collect()
    assert len(rows) == len(texts)
    for found in rows:
        ids = library.encode(found.row.text or "", add_special_tokens=False).ids
        assert [int.from_bytes(found.ids[i : i + 4], "little") for i in range(0, len(found.ids), 4)] == ids, found.row.text
        assert found.decoded == library.decode(ids, skip_special_tokens=False)
        assert found.row.ids == b"x" and found.row.decoded == "y"


def test_no_documents_and_unknown_ids(spark, no_docs, definition):
    assert word_bpe.decode_words(word_bpe.encode_words(no_docs, definition), definition).count() == 0
    odd = spark.createDataFrame([(None, None), (None, b"\xff\xff\xff\x7f\x40\x01\x00\x00")], "row string, ids binary")
    assert [r.decoded for r in word_bpe.decode_words(odd, definition).collect()][0] == ""


def test_other_vocabularies_are_refused(tokenizers):
    with open(f"{tokenizers}/byte_bpe_50k.json") as file, pytest.raises(ValueError):
        word_bpe.check_definition(file.read())


def test_job_gives_digests_of_ids_and_text(spark, definition, tmp_path):
    rows = [(1, "Some words, twice. Some words"), (2, None), (3, "é" * 9000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.merged_words(spark, str(tmp_path)).collect()}
    for doc, text in rows:
        ids, decoded = expected(definition, text)
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert found[doc] == (len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
