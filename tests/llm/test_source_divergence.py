"""Divergence of sources against plain Python over all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from partwise.llm import source_divergence

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least=3, top=200):
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [t.lower() for t in TERM.findall((text or "").encode())]  # bytes.lower changes A-Z only
        langs[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: share(counts[lang, s]) for s in sources}, share(whole)
        f = lambda a, b: (a - b) * (a - b) // b
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def run(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "lang string, source string, text string, n int, term string").repartition(3)
    found = source_divergence.source_divergence(docs, **options).collect()
    assert len(set(found)) == len(found)
    return {tuple(r) for r in found}


@pytest.mark.parametrize("top", [200, 3])
def test_same_as_plain_python(spark, monkeypatch, top):
    random.seed(top)
    stems = ["".join(random.choices("abCdé", k=random.randint(1, 5))) for _ in range(60)]
    # made-up terms that share long prefixes, some in too few documents
    words = stems + [a + b for a in stems[:12] for b in stems[:12]] + ["Long" * 9 + s for s in stems[:9]] + ["你好", "x" * 300]
    rows = [(random.choice(["en", "de", None]), random.choice(["a", "b", "Ä", None, "c"]), " 1,".join(random.choices(words, k=random.randint(0, 40)))) for _ in range(150)]
    rows += [("en", "a", None), ("fr", "one", "only three words"), ("fr", "two", ""), ("it", "sole", "ab ab ab"), ("en", "b", "word " * 30_000), *[("en", "c", "same text")] * 4]
    assert run(spark, rows, top_terms=top) == expected(rows, top=top)


def test_no_documents(spark):
    assert not run(spark, [])
