"""Main text of web pages, block by block, with a network that is trained on pages of the same collection.

Pages that mark their article with ``article`` or ``main`` show what is text and
what is not. They are learned from in many layouts: the article gets another
container, and menus, notices, adverts, comments and forms of other designs are
put around and into it, filled with text of other pages. The network thus has to
go by structure and context rather than by one design or its words. Where few
pages or none mark their article, it learns from invented ones too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.llm.block_labeller import Labeller, vectors
from partwise.llm.html_blocks import Block, blocks_of, place
from partwise.llm.words import text_slices

#: Pages that the network is trained on, and layouts made of each.
SAMPLE_PAGES, LAYOUTS = 150, 6
#: Pages with more elements within one another are not learned from; their text is found all the same.
DEEPEST = 200

# containers of articles and, below, of what surrounds them, as tags with words of class or id
_ARTICLES = ["article", "main", "main article", "main div.content", "div.content", "div.post.body", "div.entry.content", "section.story", "div.article.text", "main section", "div.main article.post"]
_AROUND = [
    "nav ul li a", "nav a", "header", "header div.logo a", "header nav ul li a", "div.menu ul li a", "div.nav a", "ul.breadcrumb li a", "footer", "footer p", "footer ul li a", "div.footer p", "div.copyright",
    "aside", "aside p", "aside div.widget p", "div.sidebar p", "div.sidebar ul li a", "div.related ul li a", "section.related h3", "section.related ul li a",
    "div.ad", "div.ads p", "div.advert", "div.banner", "div.sponsored p", "div.promo p", "aside.ad", "div.cookie.notice p", "div.consent p", "div.cookie.banner button", "div.notice", "div.popup p", "div.alert p",
    "form", "form p", "form label", "form button", "form div", "div.newsletter p", "div.subscribe p", "div.login form label", "div.search form", "select option",
    "div.comments p", "section.comments p", "section.comments div.comment p", "div.comment p", "ol.comments li p", "div.comments h3", "div.reply p", "section.comments article.comment p", "div.share a", "ul.social li a", "div.tags a", "div.pagination a"]


def _container(text: str) -> tuple[tuple[str, ...], ...]:
    return tuple((x.split(".")[0], *("." + w for w in x.split(".")[1:])) for x in text.split())


def _article(path: tuple[tuple[str, ...], ...]) -> int | None:
    """Where the article's own element stands in the path of a block that is part of it."""
    tags = [x[0] for x in path]
    inner = max((i for i, t in enumerate(tags) if t in ("article", "main")), default=None)
    if inner is None or {"nav", "aside", "footer", "form", "header", "button"} & set(tags[inner:]):
        return None
    return inner


def training_pages(pages: list[list[Block]]) -> tuple[list[list[Block]], list[np.ndarray]]:
    """Labelled pages in many layouts, from pages whose article is marked."""
    random = np.random.default_rng(11)
    marked = [(p, [_article(b.path) for b in p]) for p in pages]
    marked = [(p, at) for p, at in marked if any(i is not None for i in at)]
    texts = [b.text for p, _ in marked for b in p]
    out, labels = [], []

    def around(inside: tuple = ()) -> tuple[list[Block], list[int]]:
        path = inside + _container(_AROUND[random.integers(len(_AROUND))])
        n = int(random.integers(1, 5))
        linked = float(path[-1][0] == "a")
        return [Block(texts[random.integers(len(texts))], place(path), linked) for _ in range(n)], [0] * n

    for page, at in marked:
        out.append(page)
        labels.append(np.array([i is not None for i in at], float))
        for _ in range(LAYOUTS):
            outer = (("div", ".wrapper"),) if random.random() < 0.3 else ()
            own = outer + _container(_ARTICLES[random.integers(len(_ARTICLES))])
            blocks: list[Block] = []
            marks: list[int] = []

            def put(found: tuple[list[Block], list[int]]) -> None:
                blocks.extend(found[0])
                marks.extend(found[1])

            for _ in range(random.integers(0, 5)):
                put(around(outer))
            for block, i in zip(page, at):
                if i is not None:
                    put(([Block(block.text, place(own + block.path[i + 1 :]), block.linked)], [1]))
                    if random.random() < 0.05:
                        put(around(own))
            for _ in range(random.integers(0, 5)):
                put(around(outer if random.random() < 0.7 else own))
            out.append(blocks)
            labels.append(np.array(marks, float))
    return out, labels


def invented_pages(n: int) -> list[list[Block]]:
    """Pages of random words with a marked article: headings, paragraphs and lists between menus and notes."""
    random = np.random.default_rng(7)

    def words(low: int, high: int, stop: str = "") -> str:
        found = ["".join(chr(97 + c) for c in random.integers(0, 26, random.integers(2, 10))) for _ in range(random.integers(low, high))]
        return " ".join(w + stop * (i % 12 == 11 or i == len(found) - 1) for i, w in enumerate(found)).capitalize()

    def some(path: str, most: int, low: int, high: int, stop: str = "") -> list[Block]:
        inside = _container(path)
        return [Block(words(low, high, stop), place(inside), float(inside[-1][0] == "a")) for _ in range(random.integers(1, most))]

    texts = ["article p", "article p", "article", "article div", "article b", "article b p", "article p i", "article span", "article table tr td"]
    pages = []
    for _ in range(n):
        page = some("nav ul li a", 9, 1, 4) + some("aside p", 3, 3, 15, ".") + [Block(words(3, 12), place(_container("article h1")))]
        longest = (12, 40, 90)[random.integers(3)]
        for _ in range(random.integers(1, 5)):
            page += some(texts[random.integers(len(texts))], 5, 5, longest, ".")
            page += (some("article h2", 2, 2, 9), some("article ul li", 6, 4, 25), some("article blockquote p", 2, 10, 50, "."), [])[random.integers(4)]
        page += some("section h3", 2, 1, 4) + some("section ul li a", 6, 2, 9) + some("footer p", 3, 2, 12)
        # some pages are nothing but their text
        pages.append(page if random.random() < 0.8 else [b for b in page if b.path[0][0] == "article"])
    return pages


def _unnamed(page: list[Block], around: tuple) -> list[Block]:
    """The page with ``around`` in place of the elements that name its parts, so that size and links tell them apart."""
    return [Block(b.text, place(around + b.path[1:]), b.linked) for b in page]


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pages whose article is marked, but for those nested too deep."""
    for batch in batches:
        pages = [blocks_of(x) for x in batch.column("html").to_pylist()]
        keep = [max((b.inside.depth for b in p), default=0) <= DEEPEST and any(_article(b.path) is not None for b in p) for p in pages]
        yield batch.filter(pa.array(keep, pa.bool_()))


def marked_pages(pages: DataFrame) -> list[str]:
    """About ``SAMPLE_PAGES`` different pages that mark their article, or all if there are fewer, chosen by a hash of the page."""
    # most pages without a mark need not be parsed
    rows = pages.select(F.col("html").cast("string")).where(F.col("html").rlike("(?i)<(article|main)"))
    place, whole = F.pmod(F.xxhash64("html"), F.lit(1 << 40)), 1 << 40
    found: list[str] = []
    low, high = 0, min(whole, SAMPLE_PAGES * whole // max(rows.count(), 1))
    while low < high:
        chosen = rows.where((place >= low) & (place < high)).distinct()
        found += [r.html for r in chosen.mapInArrow(_marked, "html string").toLocalIterator()]
        # copies and empty marks may leave too few
        low, high = high, high if len(found) >= SAMPLE_PAGES // 2 else min(whole, 4 * high)
    return sorted(found)


def learn_layouts(pages: DataFrame) -> Labeller:
    """Train on pages of ``html`` that mark their article.

    Where there are fewer than about ``SAMPLE_PAGES``, invented pages make up for
    the rest, so a collection that marks none has its texts found as well.
    """
    found = [blocks_of(x) for x in marked_pages(pages)]
    invented = invented_pages(SAMPLE_PAGES - len(found)) if len(found) < SAMPLE_PAGES // 2 else []
    made, labels = training_pages(found + invented)
    for page in invented:
        for around in ((), (("div",),)):
            made.append(_unnamed(page, around))
            labels.append(np.array([_article(b.path) is not None for b in page], float))
    model = Labeller.fresh()
    model.learn([vectors(p) for p in made], labels)
    return model


def _extract(model: Labeller):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, offsets in text_slices(batch.column("html")):
                n = len(offsets) - 1
                pages = [blocks_of(x) for x in batch.column("html").slice(first, n).to_pylist()]
                found = model.probabilities([vectors(p) for p in pages])
                texts = ["\n".join(b.text for b, p in zip(page, likely) if p > 0.5) for page, likely in zip(pages, found)]
                yield pa.RecordBatch.from_arrays([batch.column("page_id").slice(first, n), batch.column("url").slice(first, n), pa.array(texts, pa.string())], schema=schema)

    return run


def main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id, url, text`` for every row: the blocks of its main text, a line each.

    Character references are decoded and white space within a block is one blank.
    A null or empty page, and one without main text, has an empty text.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(_extract(model), "page_id long, url string, text string")
