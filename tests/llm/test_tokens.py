import random
import struct

import numpy as np
import pytest

from partwise.llm import token_counts, token_files, unigram

# made-up texts that mix scripts, signs, white space of all kinds and a special token
SAMPLES = ["a", " ", "", "\n\n a  b", "don't stop, we'll go: now!", "é, è. ×, ÷. ñ  b　 c", "x\n  y\n\nz\t\tq", "ab<|endoftext|>cd <|endoftext|> e", "12,5% of 3.000 $", "你好 мир 한국  é", "▁ marker ▁a", "a\x00b \x85 c", "end. \n"]


def texts(n):
    random.seed(n)
    pieces = [*"aébÑ×÷.,'!| \n\t-<1", "  ", " the", " é", "'s", " ", "　", "ab", "\r\n", " x", "ation", "<|endoftext|>", "🙂", "ß"]
    return SAMPLES + ["".join(random.choices(pieces, k=random.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i - 50, t) for i, t in enumerate(texts(400))] + [(5001, None), (5002, "some words " * 5000)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_files_hold_what_the_library_encodes(spark, docs, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    definition = f"{tokenizers}/byte_bpe_50k.json"
    files = token_files.write_token_files(docs, definition, f"file://{tmp_path}/ids", 2)
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(files).collect()}
    library, start = Tokenizer.from_file(definition), 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert found.pop(row.doc_id) == (start, ids), row.text
        start += len(ids)
    assert not found


def test_single_documents_and_damage(tmp_path):
    path = tmp_path / "some.zst"
    content = {5: struct.pack("<3I", 1, 2, 3), -1: b"", 9: struct.pack("<I", 7)}
    path.write_bytes(token_files.pack_documents(content.items()))
    assert list(token_files.read_documents(str(path), {9})) == [(9, 3, content[9])]
    assert [(d, x) for d, _, x in token_files.read_documents(str(path))] == list(content.items())
    data = bytearray(path.read_bytes())
    data[-49] ^= 255  # the checksum of the first document
    path.write_bytes(data)
    with pytest.raises(ValueError):
        list(token_files.read_documents(str(path)))


def test_no_documents(no_docs, tokenizers, tmp_path):
    files = token_files.write_token_files(no_docs, f"{tokenizers}/byte_bpe_50k.json", f"file://{tmp_path}/ids", 2)
    assert token_files.read_token_files(files).count() == 0
    assert token_counts.count_tokens(no_docs, f"{tokenizers}/piece_bpe_32k.model", f"file://{tmp_path}/counts").count() == 0


def test_counts_are_right_and_only_new_texts_are_added(spark, docs, tokenizers, tmp_path):
    import sentencepiece

    model, cache = f"{tokenizers}/piece_bpe_32k.model", f"file://{tmp_path}/counts"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = docs.collect()
    half = docs.where("doc_id < 1000")
    token_counts.count_tokens(half, model, cache).count()
    before = spark.read.parquet(cache).count()
    assert before == half.selectExpr("coalesce(text, '')").distinct().count()
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, model, cache, limit=50).collect()}
    counts = {r.doc_id: len(library.encode(r.text or "")) for r in rows}
    assert found == {r.doc_id: (len((r.text or "").encode()), counts[r.doc_id], counts[r.doc_id] > 50) for r in rows}
    assert spark.read.parquet(cache).count() == docs.selectExpr("coalesce(text, '')").distinct().count()


def best_score(model, known, word):
    """Try every piece at every place."""
    best = [0.0] + [-np.inf] * len(word)
    for i in range(len(word)):
        best[i + 1] = max(best[i + 1], best[i] + model.scores[model.bytes_from + word[i]])
        for j in range(i + 1, min(len(word), i + 50) + 1):
            if word[i:j] in known:
                best[j] = max(best[j], best[i] + model.scores[known[word[i:j]]])
    return best[-1]


def test_segments_are_the_best_ones(tokenizers):
    model = unigram.load_model(f"{tokenizers}/piece_bpe_32k.model")
    known = {p: i for i, p in enumerate(model.pieces) if p and not model.bytes_from <= i < model.bytes_from + 256}
    words = [t.encode() for t in texts(200)]
    ids, counts = model.segment(words)
    for word, own in zip(words, np.split(ids, np.cumsum(counts)[:-1])):
        assert b"".join(model.pieces[i] for i in own) == word
        assert model.scores[own].sum() == pytest.approx(best_score(model, known, word))


def test_texts_survive_encoding(docs, tokenizers):
    model = unigram.load_model(f"{tokenizers}/piece_bpe_32k.model")
    known = {p: i for i, p in enumerate(model.pieces) if p and not model.bytes_from <= i < model.bytes_from + 256}
    for row in unigram.decode_pieces(unigram.encode_pieces(docs, model), model).collect():
        assert row.decoded == (row.row.text or "")
        if row.row.text and len(row.decoded) < 200:
            # words taken one by one give the best way through the whole text
            assert model.scores[row.ids].sum() == pytest.approx(best_score(model, known, b" " + row.decoded.encode()))


def _field(number, value):
    """One field of a protocol buffer: bytes, a float or a whole number."""
    kind = 2 if isinstance(value, bytes) else 5 if isinstance(value, float) else 0
    size = _number(len(value)) + value if kind == 2 else struct.pack("<f", value) if kind == 5 else _number(value)
    return _number(number << 3 | kind) + size


def _number(value):
    return bytes([value & 127 | 128]) + _number(value >> 7) if value > 127 else bytes([value])


def test_scores_of_a_unigram_vocabulary_decide(spark, tmp_path):
    """A made-up vocabulary, written by hand, gives the pieces that its library gives."""
    import sentencepiece

    draw = random.Random(5)
    words = {"▁", *"abcé", *("".join(draw.choices("▁" * first + "abcéñ", k=1)) + "".join(draw.choices("abcéñ", k=draw.randint(1, 4))) for first in (0, 3) for _ in range(60))}
    rows = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256)), *((w, -draw.uniform(1, 14), 1) for w in sorted(words))]
    pieces = b"".join(_field(1, _field(1, word.encode()) + _field(2, score) + _field(3, kind)) for word, score, kind in rows)
    # a unigram model with byte fallback that leaves texts as they are, but for a blank in front
    file = tmp_path / "made.model"
    file.write_bytes(pieces + _field(2, _field(3, 1) + _field(35, 1)) + _field(3, _field(1, b"identity") + _field(3, 1) + _field(4, 0) + _field(5, 1)))
    library = sentencepiece.SentencePieceProcessor(model_file=str(file))
    texts = [" ".join("".join(draw.choices("aabbccéñß🙂", k=draw.randint(1, 12))) for _ in range(draw.randint(1, 8))) for _ in range(300)]
    found = unigram.encode_pieces(spark.createDataFrame([(t,) for t in texts], "text string"), unigram.load_model(str(file)), verify=True).collect()
    assert {r.row.text: list(r.ids) for r in found} == {t: library.encode(t) for t in texts}
    assert all(r.restored for r in found)
