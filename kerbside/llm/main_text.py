"""Main text of web pages, found with one wrapper per site.

All pages of a host are folded into its wrapper: tasks fold what they read, and
only one wrapper per task and host is shuffled.  Each page is then matched
against the wrapper, which tells its own text from the site's template, and its
text is read from the slots that hold the article.  These are the slots in
article elements if they hold a good part of the page's own text, or else those
in the element where most of such pages' text lies.  A page of another layout,
without these slots, keeps all its text that is neither template nor aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.blocks import text_blocks
from kerbside.llm.tables import stored
from kerbside.llm.wrappers import Item, Matcher, from_json, merge, page_wrapper, to_json
from kerbside.sources.tables import read_table

# Elements that are not the article, and words in class, id or role that mark such parts
ASIDE_ELEMENTS = frozenset("head nav aside footer menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split())
# With one of these words a name tells how a part looks, not what it is: "no-sidebar", "has-share"
STATE_WORDS = frozenset("no not non has have with without is hide show enable enabled disable disabled layout".split())
ARTICLE_ELEMENTS = frozenset(["article", "main"])
# An article element with less than one in so many characters of a page's own text is a teaser
TEASER = 4


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


@lru_cache(maxsize=100_000)
def asides(path: str) -> tuple[str, ...] | None:
    """The parts around a block, as paths, that their names call aside; None if an element rules the block out."""
    inside, at, found = False, "", []
    for element in path.split("/"):
        name, *names = element.split(".")
        at += f"/{element}"
        if name in ASIDE_ELEMENTS or name == "header" and not inside:
            return None
        words = [set(each.split("-")) for each in names]
        if name == "form" or name not in ("html", "body") and any(each & ASIDE_WORDS and not each & STATE_WORDS for each in words):
            found.append(at)
        inside |= name in ARTICLE_ELEMENTS
    return tuple(found)


@lru_cache(maxsize=100_000)
def holds_story(path: str, part: str) -> bool:
    """Whether a block shows that the ``part`` around it is more than an aside: it lies in an article element or is a page's heading."""
    inner = [x.partition(".")[0] for x in path.split("/")[part.count("/") - 1:]]
    return inner[-1] == "h1" or not ARTICLE_ELEMENTS.isdisjoint(inner)


@lru_cache(maxsize=100_000)
def is_marked(path: str) -> bool:
    """Whether a block lies in an article element."""
    return any(x.partition(".")[0] in ARTICLE_ELEMENTS for x in path.split("/"))


def length(blocks: list[tuple[str, str]]) -> int:
    return sum(len(text) for _, text in blocks)


def open_blocks(page: str) -> list[tuple[str, str]]:
    """The blocks of a page that are not aside.

    A part that holds most of the page's text, its heading or article included,
    is no aside whatever its names say.
    """
    blocks = [(path, text, parts) for path, text in text_blocks(page) if (parts := asides(path)) is not None]
    held: dict[str, int] = {}
    story = set()
    for path, text, parts in blocks:
        for part in parts:
            held[part] = held.get(part, 0) + len(text)
            if holds_story(path, part):
                story.add(part)
    most = sum(len(text) for _, text, _ in blocks) / 2
    return [(path, text) for path, text, parts in blocks if all(part in story and held[part] > most for part in parts)]


def folded(blocks: list[tuple[str, str]]) -> tuple[Item, ...]:
    """The wrapper of one page.  Its characters count towards the site's story element only if article elements do not hold its text."""
    return page_wrapper(blocks, counted=TEASER * length([block for block in blocks if is_marked(block[0])]) < length(blocks))


def story_slots(matcher: Matcher) -> set[int]:
    """The slots of a site's wrapper that belong to the article on pages whose article elements do not hold it.

    They are the slots in the element that holds most of the text that differs
    between these pages, less what is the same on every page.
    """
    own = {at: slot.chars for at, slot in enumerate(matcher.slots) if not slot.is_template()}
    where, total = "", sum(own.values())
    while True:  # go down while one element holds most of the text
        inner: dict[str, int] = {}
        for at, chars in own.items():
            name = matcher.labels[at]
            if name.startswith(where) and "/" in name[len(where):]:
                child = where + name[len(where):].partition("/")[0] + "/"
                inner[child] = inner.get(child, 0) + chars
        best = max(inner, key=lambda x: (inner[x], x), default="")
        if not best or inner[best] < 0.6 * total:
            return {at for at in own if matcher.labels[at].startswith(where)}
        where = best


@lru_cache(maxsize=200)
def site_reader(wrapper: str) -> tuple[Matcher, set[int], set[int], set[int]]:
    """A site's wrapper, ready to match pages, and its slots of template text, in article elements and in the story element."""
    matcher = Matcher(from_json(wrapper))
    template = {at for at, slot in enumerate(matcher.slots) if slot.is_template()}
    return matcher, template, {at for at, name in enumerate(matcher.labels) if is_marked(name)}, story_slots(matcher)


def read_by_wrapper(blocks: list[tuple[str, str]], wrapper: str) -> list[tuple[str, str]]:
    """The blocks of a page that fill the article slots of its site's wrapper; of another layout, all that is no template."""
    matcher, template, marked, story = site_reader(wrapper)
    filled = list(zip(blocks, matcher.match([name for name, _ in blocks])))
    own = [block for block, slot in filled if slot not in template]
    article = [block for block, slot in filled if slot in marked]
    if article and TEASER * length(article) >= length(own):
        return article
    return [block for block, slot in filled if slot in story] or own or blocks


def site_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` for each host of ``pages`` (``host``, ``html``), from all its pages that have text."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites: dict[str, tuple[Item, ...]] = {}
        for batch in batches:
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if blocks := open_blocks(page):
                    sites[site] = merge(sites[site], folded(blocks)) if site in sites else folded(blocks)
        yield _batch(sites)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites: dict[str, tuple[Item, ...]] = {}
        for batch in batches:
            for site, text in sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                sites[site] = merge(sites[site], from_json(text)) if site in sites else from_json(text)
        yield _batch(sites)

    schema = "host string, wrapper string"
    return pages.mapInArrow(infer, schema).repartition("host").mapInArrow(settle, schema)


def _batch(sites: dict[str, tuple[Item, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(sites), pa.string()), pa.array(map(to_json, sites.values()), pa.string())], ["host", "wrapper"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    A null or empty page, or one with nothing but asides, has an empty text.
    Pages without a host share one wrapper.  Repeated rows each give a row, and
    other columns are ignored whatever their names.
    """
    source = pages.select(F.col("page_id").cast("long"), "url", host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = stored(site_wrappers(source.select("host", "html")), "site-wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                blocks = open_blocks(page)
                if wrapper:
                    blocks = read_by_wrapper(blocks, wrapper)
                texts.append(" ".join(text for _, text in blocks))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return source.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return main_texts(read_table(spark, folder, "pages"))
