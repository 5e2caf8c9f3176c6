import random

import numpy as np

from partwise.llm import html_text, language, toxicity, top_products
from partwise.llm.html_blocks import blocks_of

# made-up languages, each with syllables of its own
SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sche ung ein zu ver", "cc": "ción el que ado mi", "dd": "ère ou le pas ka"}


def made_text(random_, lang, n):
    return " ".join("".join(random_.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    chance = random.Random(1)
    rows = [(lang, made_text(chance, lang, 20)) for lang in SYLLABLES for _ in range(40)] + [(None, "ka lo"), ("aa", None), ("zz", "123")]
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == sorted(SYLLABLES)
    unseen = [(lang, made_text(chance, lang, 15)) for lang in SYLLABLES for _ in range(50)]
    odd = [("und", None), ("und", ""), ("und", "12 %&. —"), ("bb", made_text(chance, "bb", 20_000))]
    found = language.identify_languages(spark.createDataFrame(unseen + odd, "score string, text string"), model).collect()
    assert sum(r.lang_pred == r.row.score for r in found) >= 0.98 * len(found)
    assert all(r.lang_pred == "und" and r.score == 0 and r.ambiguous for r in found if r.row.score == "und")
    assert all(0 <= r.score <= 1 for r in found)


def test_many_languages_have_codes_far_apart():
    codes = language.codewords(20)
    apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(apart) >= 15


def test_no_labelled_text(spark):
    model = language.learn_languages(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([("words",), (None,)], "text string")
    assert [r.lang_pred for r in language.identify_languages(docs, model).collect()] == ["und", "und"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs.selectExpr("1L as doc_id", "text"), labels)).collect()
    assert all(r.score < 0.1 for r in scores)


def test_learned_insults_are_found_in_disguise(spark):
    chance = random.Random(3)
    docs, labels = [], []
    for i in range(600):
        words = made_text(chance, chance.choice(list(SYLLABLES)), 40).split()
        if i % 8 == 0:  # made-up insults
            words[5:5] = chance.choices(["gronkel", "blarfig", "snotzer"], k=2)
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 8 == 0)))
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert {"gronkel", "blarfig", "snotzer"} == set(model.terms)
    rows = [(1, "you GRONKEL, go away"), (1, "you gr0nkеl, go аway"), (1, "bl­arfig"), (0, "ungronkel and nothing else"), (0, "friendly words"), (0, ""), (0, None), (0, "look, the gronkel bird sings")]
    careful = toxicity.ToxicityModel(model.terms, ("gronkel bird",), model.slope, model.offset)
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "n_terms int, text string"), careful).collect()
    assert [int(r.score >= 0.7) for r in found] == [r.row.n_terms for r in found]


def test_products_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(top_products, "TASK_VECTORS", 150)
    monkeypatch.setattr(top_products, "BUCKET", 16)
    monkeypatch.setattr(top_products, "QUERY_BYTES", 400)
    chance = np.random.default_rng(2)
    centre = chance.normal(0, 300, 6)
    rows = [(i, (centre + chance.normal(0, 60, 6)).astype(int).tolist() if i % 2 else (chance.normal(0, 1, 6) * 10 ** chance.uniform(0, 3)).astype(int).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[1][1]) for i in range(30)] + [(2000, [0] * 6), (2001, [5]), (2002, []), (2003, None), (None, [1] * 6), (2004, [1 << 30] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    found = top_products.top_products(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()
    full = {i: v + [0] * (6 - len(v)) for i, v in rows if i is not None and v is not None}
    want = []
    for q in (i for i in full if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(full[q], v)), i) for i, v in full.items() if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:7])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_scaling_leaves_out_what_is_not_finite(spark):
    rows = [([0.5, -0.0001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(top_products.scaled("v").alias("v")).collect()
    assert [r.v for r in found] == [[512, -1], None, None, None, None, []]


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a><li><a>News</a></ul></nav>
<%(tag)s><h1>Title &amp; more</h1><p>First <b>bold</b>&nbsp; words<br>of %(i)s.<script>var x = "</p>";</script> End<p>Second part of the text, which goes on.</p></%(end)s>
<div class="comments"><p>I liked number %(i)s.</p></div><form><label>Mail</label></form><footer>&copy; us</footer>"""


def test_blocks_of_broken_markup():
    found = [(b.text, b.path[-1][0] if b.path else None) for b in blocks_of(PAGE % {"tag": "article", "end": "article", "i": 7})]
    assert found[2:5] == [("Title & more", "h1"), ("First bold words of 7. End", "p"), ("Second part of the text, which goes on.", "p")]
    assert blocks_of(None) == blocks_of("") == blocks_of("<!-- <p>x</p>") == blocks_of("<script>x") == []
    assert [b.text for b in blocks_of("a < b <p title='x>y'>c</p")] == ["a < b", "c"]


def test_network_learns_what_the_article_is(spark):
    rows = [(i, None, PAGE % {"tag": "article", "end": "article", "i": i}) for i in range(60)]
    model = html_text.learn_layouts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    other = PAGE % {"tag": 'div id="content"', "end": "div", "i": 99}
    pages = spark.createDataFrame([*rows[:5], (70, "u", other), (71, "u", None), (72, "u", "<nav>x</nav>")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.main_text(pages, model).collect()}
    text = "Title & more\nFirst bold words of %s. End\nSecond part of the text, which goes on."
    assert found == {i: text % i for i in range(5)} | {70: text % 99, 71: "", 72: ""}


def test_pages_without_a_marked_article_have_a_text(spark):
    rows = [(i, "u", PAGE % {"tag": "div", "end": "div", "i": i}) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_text.main_text(pages, html_text.learn_layouts(pages)).collect()
    assert all("Second part of the text, which goes on." in r.text and "Home" not in r.text for r in found)


def test_rare_marked_pages_are_all_learned_from(spark):
    marked = [PAGE % {"tag": "article", "end": "article", "i": i} for i in range(12)]
    others = [PAGE % {"tag": "div", "end": "div", "i": i} for i in range(3000)] + ["<article></article><p>x</p>"] * 500
    pages = spark.createDataFrame([(x,) for x in [*marked, *others, None]], "html string")
    assert html_text.marked_pages(pages) == sorted(marked)


def test_gradients_equal_differences():
    chance = np.random.default_rng(1)
    model = html_text.Labeller.fresh()
    pages = [chance.normal(size=(k, html_text.vectors([]).shape[1])) for k in (3, 5)]
    x, mask = np.zeros((2, 5, pages[0].shape[1])), np.array([[1.0, 1, 1, 0, 0], [1, 1, 1, 1, 1]])
    x[0, :3], x[1] = pages
    wanted = chance.integers(0, 2, (2, 5)) * mask

    def loss():
        found = np.stack([np.r_[p, np.full(5 - len(p), 0.5)] for p in model.probabilities(pages)])
        return -(mask * (wanted * np.log(found) + (1 - wanted) * np.log(1 - found))).sum() / mask.sum()

    for weights, gradient in zip([*model.gates, model.label], model._gradients(x, mask, wanted)):
        for _ in range(5):
            at = tuple(chance.integers(0, n) for n in weights.shape)
            kept = weights[at]
            weights[at] = kept + 1e-5
            above = loss()
            weights[at] = kept - 1e-5
            below = loss()
            weights[at] = kept
            assert abs((above - below) / 2e-5 - gradient[at]) < 1e-6


def test_a_common_header_hides_no_insult(spark):
    chance = random.Random(5)
    docs = []
    for i in range(400):
        words = made_text(chance, "aa", 30).split()
        if i % 4 == 0:  # made-up insults
            words.insert(9, chance.choice(["gronkel", "blarfig"]))
        docs.append((i, "THIS MESSAGE WAS SENT BY THE BOARD OF A CLUB\n" + " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs)
    found = toxicity.score_toxicity(docs, model).collect()
    assert [int(r.score >= 0.7) for r in found] == [r.row.toxic for r in found]


def test_phrases_of_clean_texts_are_exceptions(spark):
    chance = random.Random(6)
    insult = lambda i: {0: "you gronkel", 1: "the gronkel bird"}.get(i % 8, "")
    docs = [(i, f"{made_text(chance, 'bb', 15)} {insult(i)} {made_text(chance, 'bb', 15)}", int(i % 8 == 0)) for i in range(0, 1600)]
    docs = [d for d in docs if d[0] % 8 != 1 or d[0] < 60]
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame, frame)
    assert "gronkel bird" in model.exceptions
    assert all(r.score < 0.7 for r in toxicity.score_toxicity(frame.where("doc_id % 8 = 1"), model).collect())


def test_a_language_depends_on_the_text_alone():
    chance = random.Random(7)
    texts = [x.encode() for lang in SYLLABLES for n in (0, 1, 2, 9) for x in (made_text(chance, lang, n), made_text(chance, lang, n)[:1])]
    model = language.LanguageModel(["a", "b"], language.codewords(2), np.random.default_rng(1).normal(size=(1, language.FEATURES)).astype(np.float32))

    def scores(some):
        return model.scores(np.frombuffer(b"".join(some), np.uint8), np.cumsum([0, *map(len, some)])).tolist()

    alone = [scores([t])[0] for t in texts]
    assert scores(texts) == alone and scores(texts[::-1]) == alone[::-1]


def test_rows_with_one_id_are_searched_and_found_apart(spark):
    rows = [(100, [3, 0]), (100, [0, 5]), (7, [1, 1]), (7, [1, 1]), (9, [-2, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    found = sorted(map(tuple, top_products.top_products(vectors, vectors.where("vec_id = 100"), 3).collect()))
    assert found == sorted([(100, 1, 7, 3), (100, 2, 7, 3), (100, 3, 100, 0), (100, 1, 9, 10), (100, 2, 7, 5), (100, 3, 7, 5)])
    twins = top_products.top_products(vectors, vectors.where("vec_id = 7"), 1).collect()
    assert [tuple(r) for r in twins] == [(7, 1, 100, 5)] * 2
    assert top_products.top_products(vectors.where("false"), vectors.where("false"), 3).count() == 0
