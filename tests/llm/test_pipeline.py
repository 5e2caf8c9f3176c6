import random

import corpus_pipeline


def test_stages_catch_planted_cases_and_keep_clean_documents(spark, tokenizers, tmp_path):
    chance = random.Random(8)
    # made-up languages and texts
    words = {lang: ["".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(400)] for lang, letters in (("aa", "abcde"), ("bb", "mnopqr"))}
    text = lambda lang, n: " ".join(chance.choices(words[lang], k=n))
    clean = {i: (lang, text(lang, 120)) for i, lang in enumerate(["aa", "bb"] * 30)}
    item, passage = text("aa", 25), text("bb", 70)
    near = clean[4][1].split()
    near[50] = "changed"
    planted = {
        100: ("aa", clean[0][1]), 101: ("aa", " ".join(near)), 102: ("aa", f"{text('aa', 40)} {item} {text('aa', 40)}"),
        103: ("bb", f"{text('bb', 60)} {passage} {text('bb', 60)}"), 104: ("bb", f"{text('bb', 60)} {passage} {text('bb', 60)}"), 105: ("aa", "12 34 -- 56"), 106: ("aa", None)}
    rows = [(i, t, lang, "src", t and len(t)) for i, (lang, t) in (clean | planted).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(clean) | {103, 104}
    assert all(found[i].text == t and found[i].restored and found[i].n_tokens == len(found[i].ids) for i, (_, t) in clean.items())
    assert passage in found[103].text and len(found[104].text) == found[104].n_chars < 0.8 * len(planted[104][1])
    assert planted[104][1].startswith(found[104].text[:200])


def test_stages_take_no_documents_and_clashing_columns(spark, tokenizers, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, ids string, row int, spans string")
    none.write.parquet(f"{tmp_path}/documents.parquet")
    items = [(1, "fair"), (2, " ".join(f"word{i}" for i in range(12)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    docs = spark.createDataFrame([(1, "a fair text of its own", "x", 5, "s"), (2, f"see {items[1][1]} there", "y", 6, "t")], "doc_id long, text string, ids string, row int, spans string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    # a benchmark item of one word marks no document
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
    found = corpus_pipeline.encode_texts(spark, docs, str(tmp_path)).collect()
    assert all(r.restored and r.n_tokens == len(r.ids) and r.row in (5, 6) for r in found)
