"""Language ID, cleaning, near-duplicates, URL filter, archives and page text on made-up rows."""

import base64
import hashlib
import random
import uuid
from collections import Counter

import numpy as np
import pytest
import zstandard

import corpus_pipeline
from carelens.llm import components, language_id, line_cleaning, near_dedup, page_text, url_filter, warc
from carelens.llm import weighted_minhash as wm
from carelens.llm.storage import Workspace


def words(rng, n, letters):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)  # made-up languages: two sets of letters
    letters = {"xa": "aeioklmn", "xb": "aeiostrz"}
    rows = [(k, words(rng, 40, letters[lang]), lang) for k in range(200) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.train_profiles(docs.where("doc_id < 100"))
    tested = docs.where("doc_id >= 100").withColumn("p", language_id.language_of(docs["text"], profiles))
    assert tested.where("p.lang = lang").count() >= 0.95 * tested.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("a" * 300_000,)], "text string")
    found = [r.p for r in odd.select(language_id.language_of(odd["text"], profiles).alias("p")).collect()]
    assert [p.lang for p in found[:3]] == ["und"] * 3 and found[3].lang in letters
    assert all(0 <= p.score <= 1 for p in found)
    assert language_id.train_profiles(docs.limit(0)) == {}


def test_short_texts_are_kept_whatever_their_score(spark):
    rng = random.Random(6)  # made-up language and texts
    rows = [(k, words(rng, 40, "aeioklmn"), "xa") for k in range(50)]
    rows += [(100, "Von.", None), (101, "Zürück", None), (102, "12 !?", None), (103, "", None), (104, None, None),
             (105, words(rng, 40, "qxzwvjyg"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {*range(50), 100, 101}


def test_line_rules_and_counts(spark):
    rng = random.Random(5)  # made-up sentences
    clean = "\n".join(f"{words(rng, 9, 'abcdefghij')}, {words(rng, 4, 'klmnopqrst')}." for _ in range(12))
    menu = "Home | About | News | Contact | Help | Login\n" * 3
    assert line_cleaning.clean_lines(menu + clean) == clean
    rows = [(1, clean), (2, " | ".join(f"w{k}" for k in range(90))), (3, None), (4, ""), (5, "a b c " * 40),
            (6, "x y\x1cz # $\none\n\none\n one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in line_cleaning.judge_documents(docs).collect()}
    assert found[1].kept and not found[2].kept and not found[2].base_failed
    assert found[3].n_words == found[4].n_words == 0 and found[3].base_failed
    assert found[5].n_repeat_words == found[5].n_words == 120 and found[5].base_failed
    assert (found[6].n_words, found[6].word_chars, found[6].n_symbols, found[6].n_dup_lines) == (6, 16, 2, 1)


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 60, 900).astype(np.uint64)
    b = np.concatenate((a[:500], rng.integers(30, 90, 400).astype(np.uint64)))
    ca, cb = Counter(a.tolist()), Counter(b.tolist())
    exact = sum((ca & cb).values()) / sum((ca | cb).values())
    assert wm.similarity(wm.numbered(a), wm.numbered(b)) == pytest.approx(exact)
    signed = wm.signatures([wm.mix(a), wm.mix(b)], 8192)
    assert (signed[0] == signed[1]).mean() == pytest.approx(exact, abs=0.03)


def test_shingles_ignore_case_and_spacing():
    assert (wm.shingles("One two\nTHREE four  five six") == wm.shingles("one two three four five six")).all()
    assert len(wm.shingles("one two")) == 1 and len(wm.shingles(None)) == len(wm.shingles(" \n")) == 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)  # made-up texts: families of edited copies and strangers
    rows = []
    for family in range(12):
        base = [words(rng, 1, "abcdefgh") for _ in range(120)]
        for _ in range(15 if family == 0 else 3):
            copy = list(base)
            copy[rng.randrange(120)] = "edited"
            rows.append((len(rows), " ".join(copy)))
    rows += [(100, None), (101, ""), (102, "short one"), (103, "Short  ONE"), (104, "word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = dict(near_dedup.near_duplicates(docs).collect())
    bags = {i: wm.numbered(wm.shingles(t)) for i, t in rows}
    expected = {i: i for i in bags}
    for a in bags:
        for b in bags:
            if a < b and wm.similarity(bags[a], bags[b]) >= 0.8:
                low, high = sorted((expected[a], expected[b]))
                expected = {k: low if v == high else v for k, v in expected.items()}
    assert found == expected
    assert near_dedup.near_duplicates(docs.limit(0)).isEmpty()


def test_large_groups_at_the_threshold_match_brute_force(spark):
    rng = random.Random(8)  # made-up texts: copies of one text with edits, many of them just under 0.8
    base = [words(rng, 1, "abcdefgh") for _ in range(200)]
    texts = []
    for k in range(400):
        copy = list(base)
        for at in rng.sample(range(0, 200, 5), rng.choice((3, 4, 5, 6))):
            copy[at] = f"edit{k}" if rng.random() < 0.7 else "edited"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bags = [wm.numbered(wm.shingles(t)) for t in texts]
    expected = list(range(len(bags)))
    for b in range(len(bags)):
        for a in range(b):
            if expected[a] != expected[b] and wm.similarity(bags[a], bags[b]) >= 0.8:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if v == high else v for v in expected]
    assert 20 < len(set(expected)) < 380
    assert dict(near_dedup.near_duplicates(docs).collect()) == dict(enumerate(expected))
    members = docs.selectExpr("1L AS key", "doc_id AS id", "doc_id AS class")
    packed = near_dedup.shingle_bags(docs.toDF("id", "text"), members.select("id"))
    for block in (10_000, 10**6):  # many tiles and one
        links = near_dedup.joined_classes(members, packed, 0.8, block)
        joined = dict(components.connected_components(links, Workspace(spark, "test")).collect())
        assert [joined.get(k, k) for k in range(len(bags))] == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = dict(components.connected_components(frame, Workspace(spark, "test")).collect())
    assert found == {k: 1 for k in range(2, 41)} | {k: 100 for k in range(101, 130)}


def test_longest_rule_wins(spark):
    urls = [(1, "http://WWW.Example.NET/en/1?q"), (2, "https://a.net/x"), (3, "http://notanet/x"), (4, None),
            (5, "no scheme"), (6, "http://example.com/de/#x"), (7, "http://x.org/fr/a"), (8, "http://evilexample.net/en/")]
    frame = spark.createDataFrame(urls, "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
             url_filter.judge_urls(frame, url_filter.RULES, None).collect()}
    assert found == {
        1: ("www.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.net", "/x", "net/", "block"),
        3: ("notanet", "/x", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("example.com", "/de/", "example.com/de/", "block"), 7: ("x.org", "/fr/a", "org/fr/", "allow"),
        8: ("evilexample.net", "/en/", "net/", "block")}


def test_classifier_learns_from_labelled_urls(spark):
    rows = [(f"{'casino' if k % 2 else 'library'}{k}.test", f"/page/{k}", "block" if k % 2 else "allow") for k in range(300)]
    model = url_filter.train_classifier(spark.createDataFrame(rows, "host string, path string, verdict string"))
    new = [(k, f"http://{'casino' if k % 2 else 'library'}{k}.test/new/{k}") for k in range(1000, 1100)]
    judged = url_filter.judge_urls(spark.createDataFrame(new, "page_id long, url string"), {}, model).collect()
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in judged) >= 95
    assert url_filter.train_classifier(spark.createDataFrame(rows[:1], "host string, path string, verdict string")) is None


def test_archive_round_trip(spark, scratch_dir):
    rows = [(k, f"http://x.test/{k}", "é" * k) for k in range(50)] + [(60, None, "é" * 9), (61, "u\r\nv", None), (62, "", "a" * 500_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    index = warc.write_archive(pages, path, frame_bytes=300)
    found = {r.page_id: r for r in warc.read_archive(index, path).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload, r = (html or "").encode(), found[page]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == {60: ("revisit", 9), 61: ("revisit", 0)}.get(page, ("response", None))
        assert r.payload == (None if r.refers_to is not None else payload)
    bundle = index.first()["bundle"]
    with open(f"{path}/{bundle}", "rb") as file:  # any Zstandard program reads the whole bundle
        data = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert data.count(b"WARC/1.1\r\n") == index.where(index["bundle"] == bundle).count()


def test_archives_of_odd_tables(spark, scratch_dir, monkeypatch):
    schema = "page_id long, url string, html string"
    empty = f"{scratch_dir}/{uuid.uuid4().hex}"
    assert warc.read_archive(warc.write_archive(spark.createDataFrame([], schema), empty), empty).isEmpty()
    rows = [(None, "u", "a"), (1, "u", "a"), (1, "u", "a"), (2, "v", "b" * 5000), (None, None, None)]
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    index = warc.write_archive(spark.createDataFrame(rows, schema).coalesce(1), path, frame_bytes=100)
    monkeypatch.setattr(warc, "READ_BYTES", 100)
    back = warc.read_archive(index, path)
    assert back.rdd.getNumPartitions() > 3
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in back.collect()) == [
        (0, 0, "response", None), (0, 1, "revisit", 1), (1, 1, "response", None), (1, 1, "response", None),
        (2, 5000, "response", None)]


def test_marked_article_without_furniture():
    page = ("<html><head><title>T</title></head><body class='has-sidebar'><header>Site</header><nav>Menu</nav><article>"
            "<h1>A &amp; B</h1><p>One <b>t</b>wo\n three<br>four<p>five<div class='ad'>Buy</div><form>Search</form>"
            "<script>var t='</p>'</script><section id='comments'><p>First!</p></section></article><footer>F</footer>")
    assert page_text.main_text(page_text.page_lines(page), []) == "A & B One two three four five"
    assert page_text.page_lines(None) == page_text.page_lines("") == []


def test_text_after_left_out_end_tags_and_in_builder_blocks():
    page = ("<html><head><meta charset='utf-8'><title>T</title><body><article><div class='elementor-widget'>One</div>"
            "<p class='ad'>Buy<p>two<ul><li class='share'>Share<li>three</ul><div class='widget'>Weather</div></article>")
    assert page_text.main_text(page_text.page_lines(page), []) == "One two three"


def test_shared_lines_are_the_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(60):
        a, b = (rng.choices("abcd", k=rng.randrange(12)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert len(page_text.shared_lines(a, b)) == table[-1, -1]


def test_unmarked_pages_lose_what_neighbours_share(spark):
    def page(k):
        return f"<div>Welcome to the site</div><div>Story {k} begins.</div><div>It ends.{k}</div><div>Contact us</div>"
    rows = [(k, f"http://x.test/a/{k}", page(k)) for k in range(5)] + [(9, None, None), (10, "http://y.test/", page(10))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found[9] == "" and found[10].startswith("Welcome")
    assert all(found[k] == f"Story {k} begins. It ends.{k}" for k in range(5))


def test_neighbours_decide_for_lines_beside_marked_articles(spark):
    def page(k):
        return (f"<div>Welcome</div><div>Headline {k}</div><article><p>Story {k}.</p><p>Quoted.</p></article>"
                "<div>Contact us</div>")
    rows = [(k, f"http://x.test/a/{k}", page(k)) for k in range(5)] * 2 + [
        (None, "http://y.test/1", page(6)), (None, "http://y.test/1", page(7)), (8, "http://z.test/", page(8))]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in found) == sorted(
        [f"Headline {k} Story {k}. Quoted." for k in (*range(5), *range(5), 6, 7)] + ["Story 8. Quoted."])


# Made-up pages whose names mislead, each with the one word that is its text.
@pytest.mark.parametrize("page", [
    "<div class='layout menu-left'><main>Text</main></div>",
    "<div class='site-with-sidebar'><article>Text</article><p>Menu</p></div>",
    "<div id='search-results-page'><article>Text</article></div>",
    "<article>Text</article><div class='related-posts'><article>Teaser</article></div>",
    "<article>Text</article><div class='comments'><article>Comment</article></div>",
    "<article><div class='elementor-widget'>Text</div></article>",
    *[f"<article>Text<div class='{name}'>Other</div></article>" for name in (
        "comment-list", "ad-slot", "cookie-notice", "related-posts", "share-buttons", "sidebar-left", "post-comments")],
])
def test_names_of_wrappers_and_parts_of_articles(page):
    assert page_text.main_text(page_text.page_lines(page), []) == "Text"


def test_thousands_of_equal_lines_align_at_once():
    assert len(page_text.shared_lines(["x"] * 20_000, ["x"] * 19_000)) == 19_000
