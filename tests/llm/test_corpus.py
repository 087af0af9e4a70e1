"""Corpus operators against brute-force versions and round trips on small made-up tables."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm import (exact_dedup, language, main_text, mixing, near_dedup, neighbours, packing, quality, rare_shingles, toxicity)
from kerbside.llm.components import components
from kerbside.llm.token_counts import token_counts
from kerbside.llm.wordpieces import tokenizer_path
from kerbside.llm.wrappers import MOST_SLOTS, Matcher, from_json, merge, page_wrapper, pattern, to_json

SCHEMA = "doc_id long, text string, lang string, source string, note int"
EMPTY = [(900, None, None, None, 1), (901, "", "en", "a", None), (902, " \n", "en", None, 1)]


def made_up_words(seed, count):
    random.seed(seed)
    return [random.choice("bcdfg") + random.choice("aeiou") + random.choice("lmnrst") for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: plain ones, exact copies with other white space, near copies, a long one, odd ones."""
    rows = [(i, " ".join(made_up_words(i, 40 + 7 * i)), "en", "abc"[i % 3], i) for i in range(40)]
    rows += [(100 + i, rows[i][1].replace(" ", "\n\t", 3), "en", "a", 0) for i in range(5)]
    for i in range(20, 30):  # one word changed, which touches five shingles
        words = rows[i][1].split()
        words[len(words) // 2] = "CHANGED"
        rows.append((200 + i, " ".join(words), "en", "b", 0))
    rows.append((300, "word, Word; WORD! don't 12.5 é́  x <|endoftext|>y " * 900, "en", None, 0))
    return rows + [(301, rows[3][1], "de", "c", 0)] + EMPTY


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(4).cache()


def test_token_counts_are_the_tokenizers(documents, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(None))
    expected = {d: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for d, t, *_ in texts}
    got = {r.doc_id: r for r in token_counts(documents).collect()}
    assert {d: r.n_tokens for d, r in got.items()} == expected
    assert got[300].over_limit and not got[900].over_limit and got[900].n_bytes == 0


def test_packed_sequences_hold_every_token_once(spark, documents, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(None))
    pieces = packing.token_pieces(documents, capacity=256).cache()
    packed = packing.pack(pieces, capacity=256).cache()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 256
    back = {}
    for r in packed.orderBy("doc_id", "start").collect():
        back.setdefault(r.doc_id, []).extend(whole[r.sequence_id][r.offset:r.offset + r.length].tolist())
    assert back == {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for d, t, *_ in texts}
    assert packing.packed_documents(documents.limit(0)).count() == 0


def test_shortest_pack_first_places_every_length():
    places = packing.pack_histogram({60: 3, 40: 5, 7: 100, 1: 1000}, 100)
    assert sum(p.last - p.first + 1 for p in places) == 1108
    assert all(p.offset + p.each * p.length <= 100 for p in places)


def test_exact_duplicates_match_a_dictionary_of_texts(documents, texts):
    groups = {}
    for d, t, *_ in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), d))
    expected = {d: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, d in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.duplicate_groups(documents).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def odd_ids(spark):
    """Made-up documents: one delivered twice, one id with two texts, and rows without an id, two of them alike."""
    a, b, c, d, e = (" ".join(made_up_words(seed, 50)) for seed in range(5))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, d), (None, e), (None, e), (3, ""), (3, "")]
    return spark.createDataFrame([(i, text, "en", "a", 0) for i, text in rows], SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("groups, without, name", [
    (exact_dedup.duplicate_groups, exact_dedup.without_duplicates, "keep_id"),
    (near_dedup.near_duplicate_groups, near_dedup.without_near_duplicates, "component_id")])
def test_one_row_stays_of_each_text_whatever_its_id(odd_ids, groups, without, name):
    found = groups(odd_ids).collect()
    alone = 0 if name == "keep_id" else 1  # texts without words are no near duplicates
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in odd_ids.collect())
    assert len({r[name] for r in found}) == sum(r.kept for r in found) == 6 + alone and None not in {r[name] for r in found}
    texts = [r.text for r in without(odd_ids).collect()]
    assert len(texts) == 6 + alone and len(set(texts)) == 6


def test_mix_counts_each_row_whatever_its_id(odd_ids):
    assert len(mixing.mixed_words(odd_ids).collect()) == 9
    rows = [(r.doc_id, r.text) for r in odd_ids.collect()]
    mixed = [(r.doc_id, r.text) for r in mixing.mixed_documents(odd_ids).collect()]
    assert mixed and all(mixed.count(x) <= 2 * rows.count(x) for x in mixed) and {x for x in rows if x[1]} == set(mixed)


def test_toxic_rows_go_whatever_their_id(spark, odd_ids, monkeypatch):
    # a made-up model that calls one word toxic
    word = made_up_words(3, 50)[0] + "zork"
    monkeypatch.setattr(toxicity, "train", lambda documents, labels: None)
    monkeypatch.setattr(toxicity, "rate", lambda documents, model: documents.select("doc_id", F.col("text").contains(word).alias("toxic")))
    rows = odd_ids.unionAll(spark.createDataFrame([(None, word, "en", "a", 0), (2, word, "en", "a", 0)], SCHEMA))
    assert sorted(map(str, toxicity.without_toxic(rows, None).collect())) == sorted(map(str, odd_ids.collect()))


def test_fingerprints_of_parts_combine_to_that_of_the_whole():
    text = random.Random(1).randbytes(200_000)
    for cut in (0, 1, 65_536, 199_999):
        assert exact_dedup.combine(exact_dedup.fingerprint(text[:cut]), exact_dedup.fingerprint(text[cut:])) == exact_dedup.fingerprint(text)
    assert exact_dedup.fingerprint(b"ab") != exact_dedup.fingerprint(b"ba")


def test_comparison_tells_texts_apart_that_share_a_fingerprint():
    import pyarrow as pa
    rows = {"print": [5, 5, 5, 6], "length": [2, 2, 2, 2], "share": [0, 0, 0, 0], "doc_id": [1, 2, 3, 4], "text": [b"a b", b"ab", b"ba", b"xy"]}
    assert [x for batch in exact_dedup._differing(iter([pa.RecordBatch.from_pydict(rows)])) for x in batch.column(0).to_pylist()] == [3]


def near_groups(texts):
    """Shingle count and component of each text, by comparing all pairs."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {d: shingles(t) for d, t, *_ in texts}
    root = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(3):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {d: (len(s), root[d]) for d, s in sets.items()}


def test_near_duplicates_match_all_pairs(documents, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(documents).collect()}
    assert got == near_groups(texts)
    assert any(d != got[d][1] for d in range(220, 230))


@pytest.mark.parametrize("share", [1000, 2])
def test_near_duplicates_in_a_crowd_match_all_pairs(spark, monkeypatch, share):
    # made-up documents with one long passage in common; each odd one also shares part of the rest with the one before
    monkeypatch.setattr(near_dedup, "CROWD", 2)
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 1)
    monkeypatch.setattr(rare_shingles, "SHARE", share)
    passage, rows = made_up_words(1, 360), []
    for i in range(120):
        rest = made_up_words(1000 + i // 2, 40)
        rows.append((i, " ".join(passage + rest[:12 + i // 2 % 8] + made_up_words(2000 + i, 28 - i // 2 % 8)), "en", "a", 0))
    expected = near_groups(rows)
    assert 20 < len({c for _, c in expected.values()}) < 120
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}


def test_mix_meets_its_targets_and_repeats_itself(documents, texts):
    rows = mixing.mixed_words(documents).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d for d, *_ in texts)
    sources = {d: s for d, _, _, s, _ in texts}
    taken, target = {}, {}
    for r in rows:
        assert r.taken <= 2 * r.size
        taken[sources[r.doc_id]] = taken.get(sources[r.doc_id], 0) + r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(tuple, mixing.mixed_words(documents).collect())) == sorted(map(tuple, rows))


def test_every_stretch_of_the_mix_is_near_its_shares(spark):
    # made-up documents of three sources, one of which holds most of the words
    rows = [(i, "w " * (50 + i % 40), "en", "a" if i % 8 else "bc"[i % 16 == 0], 0) for i in range(1600)]
    slots = mixing.mix(spark.createDataFrame(rows, SCHEMA), block=100).where("position IS NOT NULL").select("doc_id", "position", "words").collect()
    sources = {i: source for i, _, _, source, _ in rows}
    total, last = sum(r.words for r in slots), max(r.position for r in slots) + 1
    for source in "abc":
        share = sum(r.words for r in slots if sources[r.doc_id] == source) / total
        for stretch in range(10):
            part = [r for r in slots if 10 * r.position // last == stretch]
            assert abs(sum(r.words for r in part if sources[r.doc_id] == source) / sum(r.words for r in part) - share) < 0.05


def test_neighbours_find_nine_in_ten(spark):
    random_rows = np.random.default_rng(3).standard_normal((600, 16)).astype(np.float32)
    random_rows[50:80] = random_rows[50]  # a common vector
    rows = [(i, x.tolist()) for i, x in enumerate(random_rows)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    x = random_rows.astype(float)
    hits = 0
    for i in range(0, 600, 50):
        far = np.sqrt(((x - x[i]) ** 2).sum(1))
        far[i] = np.inf
        hits += len(set(np.lexsort((np.arange(600), far))[:10].tolist()) & set(found[i]))
    assert hits >= 0.9 * 120 and found[50] == list(range(51, 61)) and set(found) == set(range(0, 600, 50))


def test_classifiers_on_labelled_texts(spark):
    # made-up languages, insults ("zork...") and junk ("##")
    rows, labels = [], []
    for i in range(400):
        words = made_up_words(i, 60) if i % 2 else [w[::-1] + "ij" for w in made_up_words(i, 60)]
        if i % 5 == 0:
            words[i % 60] = "zork" + words[0]
        rows.append((i, ("## " if i % 3 == 0 else " ").join(words), "xx" if i % 2 else "yy", "s", 0))
        labels.append((i, int(i % 3 != 0), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + EMPTY, SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn, test = known.where("doc_id < 300"), range(300, 400)
    toxic = {r.doc_id: r for r in toxicity.rate(docs, toxicity.train(docs, learn)).collect()}
    assert np.mean([toxic[i].toxic == (i % 5 == 0) for i in test]) > 0.95 and not toxic[900].toxic
    good = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, learn)).collect()}
    assert np.mean([(good[i] > 0.5) == (i % 3 != 0) for i in test]) > 0.95 and 0 <= good[900] <= 1
    found = {r.doc_id: r for r in language.identify(docs, language.language_profiles(docs.where("doc_id < 300"))).collect()}
    assert np.mean([found[i].lang_pred == ("xx" if i % 2 else "yy") for i in test]) > 0.95
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3


PAGE = """<html><head><title>t</title><script>var a = "</p>";</script></head><body><nav><li><a>Home</a><li><a>News</a></nav>
<div class="cookie-notice">We use cookies</div>{open}<h1>On {n}</h1><p>First <b>par</b>t {n} &amp; more<br>line</p>{more}{close}
<section id="comments"><p>Reader says {n}</p></section><aside>Other</aside><footer>&copy; site</footer></body></html>"""


@pytest.mark.parametrize("element", ["article", 'div class="story"'])
def test_main_text_leaves_out_what_surrounds_the_article(spark, element):
    # pages made up for this test
    pages = [(n, f"http://Site.example/{n}", PAGE.format(n=n, open=f"<{element}>", close=f"</{element.split()[0]}>", more=f"<p>Again {n}</p>" * (n % 3))) for n in range(12)]
    table = spark.createDataFrame(pages + [(50, None, None), (51, "x", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.main_texts(table).collect()}
    assert got == {**{n: " ".join([f"On {n} First part {n} & more line", *[f"Again {n}"] * (n % 3)]) for n in range(12)}, 50: "", 51: ""}


def test_main_text_of_every_layout_of_a_host(spark):
    # made-up pages: two layouts and an article element on one host, copies of one page on another, and pages without a host
    box = "<html><body><nav>Menu</nav><div class=box>About us</div>{}</body></html>"
    story, list_, article = "<div class=story><p>Long story number {0} told at length {0}</p></div>", "<div class=facts><p>Fact {0}</p></div>", "<article><p>Article {0}</p></article>"
    pages = [(n, f"http://a.example/{n}", box.format((story if n < 8 else list_ if n < 10 else article).format(n))) for n in range(12)]
    pages += [(n, f"http://b.example/{n}", "<html><body><p>The only page</p></body></html>") for n in range(20, 25)]
    pages += [(30, None, box.format(article.format(30))), (31, None, "<html><body><div><p>No host</p></div></body></html>")]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{n: f"Long story number {n} told at length {n}" for n in range(8)}, 8: "Fact 8", 9: "Fact 9", 10: "Article 10", 11: "Article 11",
                   **{n: "The only page" for n in range(20, 25)}, 30: "Article 30", 31: "No host"}


def test_wrappers_fold_repeats_and_optional_parts():
    one = page_wrapper([("h", "a"), ("p", "b"), ("p", "c"), ("f", "x")])
    two = page_wrapper([("h", "d"), ("ad", "e"), ("p", "f"), ("f", "x")])
    both = merge(one, two)
    slots = {item.what: item.slot for item in both}
    assert pattern(both) == "h ad? p+ f" and slots["f"].same is not None and slots["h"].same is None
    assert from_json(to_json(both)) == both


def test_pages_fill_the_slots_of_their_wrapper():
    rows = ["h p f p", "h p p p f ad p", "h f p", "h x y x y f p"]
    wrapper = page_wrapper([(x, str(i)) for i, x in enumerate(rows[0].split())])
    for row in rows[1:]:
        wrapper = merge(wrapper, page_wrapper([(x, str(i)) for i, x in enumerate(row.split())]))
    matcher = Matcher(wrapper)
    for row in rows:
        slots = matcher.match(row.split())
        assert None not in slots and [matcher.labels[slot] for slot in slots] == row.split(), pattern(wrapper)
    before, after = matcher.match("h p f p".split())[1::2]
    assert before != after and matcher.match(["h", "new", "f"])[1] is None


@pytest.mark.parametrize("page, story", [
    ('<div class="content no-sidebar"><article><p>The story</p></article></div>', "The story"),
    ('<main class="has-share"><p>The story</p></main>', "The story"),
    ('<div id="content-sidebar-wrap"><h1>Title</h1><p>The story</p></div><div class="sidebar"><p>Links</p></div>', "Title The story"),
    ('<form id="page"><h1>Title</h1><p>The story</p></form><form class="login">Name</form>', "Title The story"),
    ('<article class="card"><p>Teaser</p></article><div class="text"><p>' + "The story goes on " * 5 + "</p></div>", "The story goes on " * 5),
    ("<article><p>The story</p><figure><img><figcaption>A caption</figcaption></figure></article>", "The story A caption"),
    ('<div class="cookie-notice">We use cookies</div>', "")])
def test_main_text_drops_no_story_for_the_names_around_it(spark, page, story):
    table = spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")
    assert main_text.main_texts(table).first().text == story.strip()


def test_the_wrapper_tells_blocks_with_one_label_apart(spark):
    # made-up pages without article elements: the same paragraphs before the heading and at the end on every page
    page = "<html><body><p>Your daily paper</p><h2>News {0}</h2>{1}<hr><ul><li>More</ul><p>Call us</p></body></html>"
    pages = [(n, f"http://a.example/{n}", page.format(n, f"<p>Paragraph {n} of the story</p>" * (1 + n % 3))) for n in range(9)]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {n: " ".join([f"News {n}", *[f"Paragraph {n} of the story"] * (1 + n % 3)]) for n in range(9)}


def test_a_short_article_is_told_from_the_template_around_it(spark):
    # made-up pages: a long text that is the same on every page lies outside the article element, and one article is short
    page = "<html><body><article><p>{}</p></article><div class=box><p>" + "Our paper has been printed every day " * 5 + "</p></div></body></html>"
    stories = ["Rain"] + [f"Long story number {n} told at length " * 9 for n in range(1, 9)]
    table = spark.createDataFrame([(n, f"http://a.example/{n}", page.format(story)) for n, story in enumerate(stories)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.main_texts(table).collect()} == {n: story.strip() for n, story in enumerate(stories)}
    wrapper = main_text.site_wrappers(table.select(main_text.host(table.url).alias("host"), "html")).first().wrapper
    assert pattern(from_json(wrapper)) == "html/body/article/p html/body/div.box/p"


@pytest.mark.parametrize("own_names", [False, True])
def test_the_wrapper_of_pages_that_differ_a_lot_stays_short(own_names):
    random = np.random.default_rng(5)
    pages = []
    for n in range(150):
        story = "html/article" + (f".{'abcdefghij'[n % 10]}{'abcdefghijklmno'[n // 10]}" if own_names else "")
        pages.append(["html/h1", *[f"{story}/{name}" for name in random.choice(["p", "h2", "ul/li", "pre", "table/tr/td"], 40)], "html/p"])
    # pages fold into two wrappers, which are joined at the end
    halves = [page_wrapper([(name, str(n)) for name in pages[n]]) for n in (0, 1)]
    for n, page in enumerate(pages[2:]):
        halves[n % 2] = merge(halves[n % 2], page_wrapper([(name, str(n)) for name in page]))
    matcher = Matcher(from_json(to_json(merge(*halves))))
    assert len(matcher.labels) <= MOST_SLOTS
    assert all(None not in matcher.match(page) for page in pages)
