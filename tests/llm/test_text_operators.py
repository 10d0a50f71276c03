"""Decontamination, fingerprints, extraction, sharding, toxicity and language-model scores on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from adtrail.llm import decontamination, fingerprints, html_extraction, language_model, sharding, toxicity

WORDS = [f"word{i}" for i in range(60)]


def some_texts(count, length, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(length)) for _ in range(count)]


def plain_hits(text, items):
    words = decontamination.words_of(text)
    hit, found = set(), set()
    for item_id, item in items:
        own = decontamination.words_of(item)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for start in range(len(words) - size + 1):
                if words[start : start + size] == own[at : at + size]:
                    hit |= set(range(start, start + size))
                    found |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_windows", [500_000, 40])
def test_passages_match_plain_search(spark, monkeypatch, block_windows):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block_windows)
    items = list(enumerate(some_texts(8, 30, 1))) + [(50, "Wörd, alone"), (51, ""), (52, None), (None, "no id here"), (50, "Wörd, alone")]
    plain = some_texts(10, 80, 2)
    texts = plain + [plain[0] + " " + items[2][1][30:] + " " + plain[1], "x wörd ALONE. y", "say: No id here", None, "", items[0][1].upper()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "", "x")], "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, hits int")
    got = {r.doc_id: (r.n_words, sum(h.length for h in r.hits), r.item_ids) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert {i: got[i] for i in range(len(texts))} == {i: plain_hits(t, items) for i, t in enumerate(texts)}
    clean = decontamination.without_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.dropna(subset=["doc_id"]).collect()) == [i for i, t in enumerate(texts) if not plain_hits(t, items)[1]]


def test_fingerprints_follow_edits(spark):
    texts = some_texts(30, 300, 3)
    rows = [(10 * i, t) for i, t in enumerate(texts)] + [(5, texts[0]), (7, None), (8, ""), (9, "two words")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, next double")
    got = {r.doc_id: r for r in fingerprints.fingerprint_with_neighbours(docs).collect()}
    order = sorted(dict(rows), reverse=True)
    for own, after in zip(order, order[1:] + order[:1]):
        text, other = dict(rows)[own] or "", dict(rows)[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert got[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[own].n_chars == len(text)
    assert got[0].fingerprint == got[5].fingerprint and got[5].near_next == 1.0
    long = [got[10 * i] for i in range(1, 30)]
    assert min(r.near_edited for r in long) > 0.2 and max(r.near_next for r in long if r.doc_id != 10) < 0.1


def test_fingerprints_find_a_passage_in_long_texts(spark):
    one, other, third = some_texts(3, 5000, 11)
    passage, short = " ".join(f"shared{i}" for i in range(60)), some_texts(30, 12, 12)
    rows = [(1003, one + " " + passage), (1002, passage + " " + other), (1001, third)] + list(enumerate(short))
    got = {r.doc_id: r for r in fingerprints.fingerprint_with_neighbours(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1003].near_next > 0.002 > got[1002].near_next
    assert len(got[1001].fingerprint.split()) > 2000
    assert sum(got[i].near_edited > 0 for i in range(30)) > 5


@pytest.mark.parametrize("units, space", [(WORDS, "\n"), ([chr(0x4E00 + 7 * i) for i in range(500)], ""), (WORDS, "\t \n")])
def test_fingerprints_of_texts_without_spaces(spark, units, space):
    rng = random.Random(13)
    texts = [space.join(rng.choice(units) for _ in range(400)) for _ in range(4)]
    got = fingerprints.fingerprint_with_neighbours(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert min(r.near_edited for r in got) > 0.2 > 0.1 > max(r.near_next for r in got)


def test_hosts_agree_on_the_article(spark):
    page = (
        '<html><body><nav><a href="/">Home</a></nav><header>Site</header><div class="wrap"><div class="post-{i}"><h1>Title {i}</h1>'
        "<p>First&nbsp;line &amp; more<br>text {i} {long}<p>Second <b>bo</b>ld</div><div class='sidebar'>Side {long}</div>"
        "<section id=comments><p>Reader</p></section></div><footer>Foot</footer><script>var a='<p>x</p>'</script></body></html>"
    )
    rows = [(i, f"https://a.example/{i}", page.replace("{i}", str(i)).replace("{long}", "words " * 20), 0) for i in range(5)]
    rows += [(8, None, "<p>Only <i>this</i>", 0), (9, "https://a.example/9", None, 0), (9, "https://a.example/9", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((r.page_id, r.text) for r in html_extraction.extract_pages(pages).collect())
    assert got[3] == (3, "Title 3\nFirst line & more text 3 " + "words " * 19 + "words\nSecond bold")
    assert got[5:] == [(8, "Only this"), (9, ""), (9, "")]


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class='no-sidebar'", "form id='aspnetForm'"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_of_the_article_are_kept(wrapper, inner):
    html = (
        f"<html><body><{wrapper}><{inner}><h1>Title</h1><p>{'words ' * 40}</p></{inner}><div class='sidebar'>Side</div>"
        f"<div class='comments'><article>Reader {'x ' * 9}</article></div></{wrapper.split()[0]}><p>Foot</p></body></html>"
    )
    text = html_extraction.main_text(html, None)
    assert text == "Title\n" + "words " * 39 + "words"


LONG = "reader words " * 60


@pytest.mark.parametrize(
    "around",
    [
        f"{{}}<div class='comments'><p>{LONG}</p></div>",
        f"{{}}<section id='comments'><article><p>{LONG}</p></article></section>",
        f"{{}}<article class='comment'><p>{LONG}</p></article>",
        f"<div class='content'><div class='cookie-notice'><p>{LONG}</p></div>{{}}</div>",
        f"<div class='content-sidebar-wrap'>{{}}<div class='sidebar'>{LONG}</div></div>",
        f"<div id='site-banner-area'>{{}}<div class='comments'>{LONG}</div></div><p>Foot</p>",
    ],
)
@pytest.mark.parametrize("article", ["<article><h1>Title</h1><p>A short post.</p></article>", "<div class='post'><h1>Title</h1><p>A short post.</p></div>"])
def test_comments_and_notices_never_replace_the_article(spark, around, article):
    """Alone and with three pages of one host, whose votes decide."""
    html = "<html><body>" + around.format(article) + "</body></html>"
    assert html_extraction.main_text(html, None).removesuffix("\nFoot") == "Title\nA short post."
    pages = spark.createDataFrame([(i, f"https://b.example/{i}", html) for i in range(3)], "page_id long, url string, html string")
    assert {r.text.removesuffix("\nFoot") for r in html_extraction.extract_pages(pages).collect()} == {"Title\nA short post."}


def test_very_long_page():
    body = "".join(f"<p>Paragraph {i} &amp; more</p>" for i in range(50_000))
    assert html_extraction.main_text(f"<body><nav>Menu</nav><article>{body}</article></body>", None).count("\n") == 49_999


def test_shards_are_even_and_rebalancing_moves_little(spark):
    rows = [(i, "x" * (i % 97), 0) for i in range(3000)] + [(None, None, 0), (1, "x", 0), (1, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = sharding.shard_documents(docs, 8).collect()
    sizes, slots = Counter(), {}
    for row in placed:
        sizes[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(placed) == len(rows) and max(sizes.values()) - min(sizes.values()) < 100
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    slot_bytes = {slot: 100 + slot % 7 for slot in range(900)}
    old = sharding.make_map(slot_bytes, 8)
    new = sharding.make_map(slot_bytes, 9, old)
    assert sum(new[s] != old[s] for s in new) < 900 / 9 * 1.2


def test_stored_map_of_a_small_table_places_a_larger_one(spark, tmp_path):
    docs = spark.range(9000).selectExpr("id as doc_id", "repeat('x', 50) as text")
    folder = f"{tmp_path}/maps"
    assert sharding.shard_documents(docs.where("doc_id < 500"), 8, map_folder=folder).count() == 500
    first = sharding.newest_map(spark, folder)
    rows = Counter(r.shard for r in sharding.shard_documents(docs, 8, first).collect())
    assert sum(rows.values()) == 9000 and max(rows.values()) < 1.3 * min(rows.values())
    second = sharding.store_map(sharding.slot_map(sharding.with_slots(docs), 9, first), folder)
    assert {(r.version, r.n) for r in second.groupBy("version").agg({"*": "count"}).toDF("version", "n").collect()} == {(2, 4096)}
    assert sharding.shard_documents(docs, 9, second).count() == 9000


def test_a_map_folder_is_used_again(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('x', 50) as text")
    folder = f"{tmp_path}/maps"
    place = lambda shards: {r.doc_id: r.shard for r in sharding.shard_documents(docs, shards, map_folder=folder).collect()}
    first, again, grown = place(8), place(8), place(9)
    assert len(first) == 3000 and first == again and len(grown) == 3000
    assert 0 < sum(grown[i] != first[i] for i in first) < 3000 / 9 * 1.5
    assert spark.read.parquet(folder).groupBy("version").count().count() == 2


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = []
    for i, text in enumerate(some_texts(600, 40, 7)):
        toxic = i % 4 == 0
        ending = rng.choice(["a", "en", "ung", "ita"])
        rows.append((i, text + (f" you zorbul{ending} grimpf{ending}" if toxic else ""), int(toxic)))
    docs = spark.createDataFrame(rows + [(None, None, 0), (9000, "", 0)], "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 400").select("doc_id", "toxic")
    scored = toxicity.train(docs, labels).score(docs).where("doc_id >= 400 or doc_id is null").collect()
    right = sum((r[toxicity.SCORE] >= 0.5) == bool(r.toxic) for r in scored)
    assert right >= 0.97 * len(scored)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(docs, none).count() == len(rows) + 2


def test_base_score_is_exact_and_model_reads_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_TOKENS", 20)
    texts = some_texts(60, 50, 8) + ["", None, "Word1 unseen\x0bÄ"]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    training = docs.where("doc_id < 50")
    counts = Counter()
    for text in texts[:50]:
        counts.update(language_model.ascii_words(text) + [language_model.END])
    total, spread = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for row in language_model.score_texts(docs, training).collect():
        own = language_model.ascii_words(texts[row.doc_id]) + [language_model.END]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / spread) for t in own))
        assert row.score < 0
    stored = language_model.filter_segments(training, total)
    filter_ = language_model.whole_filter(stored, total)
    for word, n in counts.items():
        level = filter_.levels(language_model.token_keys(word.decode())[1:2] if word != language_model.END else language_model.token_keys("")[1:])
        assert level[0] >= 1 + int(math.log2(n))


def test_model_score_does_not_depend_on_the_block_size(spark, monkeypatch):
    texts = some_texts(60, 50, 9) + ["", None, "word1 never seen before"] + ["word1 word2"] * 300 + ["word3 " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = docs.where("doc_id < 50")
    scores = lambda: {r.doc_id: r.score for r in language_model.score_texts(docs, training).collect()}
    whole = scores()
    assert len(whole) == len(texts)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1500)
    for hot in (1_000_000, 20):
        monkeypatch.setattr(language_model, "HOT_NGRAMS", hot)
        assert scores() == pytest.approx(whole)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert decontamination.find_passages(docs, items).count() == 0
    assert fingerprints.fingerprint_with_neighbours(docs).count() == 0
    assert html_extraction.extract_pages(pages).count() == 0
    assert sharding.shard_documents(docs).count() == 0
    assert language_model.score_texts(docs, docs).count() == 0
