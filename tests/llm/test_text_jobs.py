"""The text jobs against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import queries
from tillroll.llm.components import connected_components
from tillroll.llm.decontamination import contained_items
from tillroll.llm.line_dedup import clean_lines, remove_repeated_lines
from tillroll.llm.main_text import extract_main_text, page_text
from tillroll.llm.near_vectors import link_vectors
from tillroll.llm.packing import pack_documents
from tillroll.llm.set_join import keep_one_each, link_similar
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.llm.token_counts import section_token_counts
from tillroll.llm.url_rules import judge_urls

WORDS = [f"w{k}" for k in range(400)]
ODD_TEXTS = [None, "", " \n\t ", "one", "ÄÖ ü\x00 end", "same text of six words here", "same text of six words here", "x " * 30_000]


def docs(spark, texts, **extra):
    """Documents with clashing extra columns."""
    rows = [(k, t, "a", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, spans int").repartition(3)


def components_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def near_texts(rng, n):
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            words = (rng.choice(texts) or "x").split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
        else:
            words = rng.choices(WORDS, k=rng.choice([1, 3, 5, 8, 20, 60, 200]))
        texts.append(" ".join(words))
    return texts


def test_components_of_long_path_and_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


@pytest.mark.parametrize("group_shingles", [2_000_000, 500])
def test_similar_sets_match_brute_force(spark, group_shingles):
    texts = ODD_TEXTS[:-1] + near_texts(random.Random(5), 250)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    pairs = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    want = components_of(range(len(sets)), pairs)
    got = link_similar(docs(spark, texts), 4, 85, group_shingles=group_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), want[k]) for k in want}


def test_keep_one_each_returns_whole_rows(spark):
    rows = docs(spark, ["a b c d e f g", "a b c d e f g", "other words are in this one", None])
    kept = keep_one_each(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


@pytest.mark.parametrize("group_bytes", [4_000_000, 2_000])
def test_repeated_strings_match_brute_force(spark, group_bytes):
    rng, texts, least = random.Random(3), [None, "", "é" * 60], 40
    for _ in range(120):
        text = "".join(rng.choices("abcdefgh ", k=rng.randrange(250)))
        text += (rng.choice(["xyz", "q", "0123456789" * 4 + "!"]) * 99)[: rng.randrange(300)] * (rng.random() < 0.3)
        source = rng.choice(texts) or ""
        texts.append(text[:80] + source[: rng.randrange(200)] + text[80:])
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + least] for t in raw for k in range(len(t) - least + 1))
    for row in remove_repeats(docs(spark, texts), least, group_bytes=group_bytes).collect():
        data = raw[row.doc_id]
        gone = np.zeros(len(data) + 2, bool)
        for k in range(len(data) - least + 1):
            if seen[data[k : k + least]] > 1:
                gone[k + 1 : k + 1 + least] = True
        runs = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
        assert [[r["from"], r["to"]] for r in row.removed] == runs
        assert row.kept == bytes(b for b, out in zip(data, gone[1:], strict=False) if not out)


@pytest.mark.parametrize("group_vectors", [20_000, 30])
def test_near_vectors_match_brute_force(spark, group_vectors):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 24))
    rows = [centres[k % 12] + rng.standard_normal(24) * 0.12 for k in range(300)]
    rows += [rows[0], rows[0] * 3, np.zeros(24), np.full(24, np.nan)]
    data = [(k, [float(x) for x in v]) for k, v in enumerate(rows)] + [(900, None), (901, [1.0, None]), (902, [])]
    got = link_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"), group_vectors=group_vectors)
    got = {r.vec_id: r for r in got.collect()}
    units = np.array(rows[:302]) / np.linalg.norm(rows[:302], axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    assert all(got[k].n_links <= near[k].sum() for k in range(302))
    assert sum(got[k].n_links for k in range(302)) >= 0.98 * near.sum()
    want = components_of(range(302), zip(*np.nonzero(near), strict=True))
    assert np.mean([got[k].component_id == want[k] for k in range(302)]) > 0.98
    assert all(got[k].n_links == 0 and got[k].kept for k in (302, 303, 900, 901, 902))


def test_packing_holds_every_token_once(spark):
    # Invented strings with characters that tokenizers are known to treat apart.
    texts = [*ODD_TEXTS, "<|endoftext|> a<|endoftext|>", "᠎\u0085  x y\r\n\n z", "don't I'LL 12½ ٣٤ 漢字🙂‍🙂"]
    rng = random.Random(1)
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0xD800), rng.randrange(32, 127)])) for _ in range(300)) for _ in range(60)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces: dict[int, list] = {}
    for row in pack_documents(docs(spark, texts), queries.rank_file()).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        assert row.length == len(row.tokens) <= 1024 and row.length & (row.length - 1) == 0
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        found = sorted(pieces[k], key=lambda r: r.start)
        assert [t for r in found for t in r.tokens] == ids
        assert [r.start for r in found] == list(np.cumsum([0] + [r.length for r in found[:-1]]))
        assert {r.doc_tokens for r in found} == {len(ids)}


def test_checksums_are_of_the_ids(spark):
    packed = pack_documents(docs(spark, ["some words", None]), queries.rank_file())
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in queries.with_checksums(packed).collect()}
    for row in packed.collect():
        assert sums[row.doc_id, row.start] == zlib.crc32(np.array(row.tokens, "<u4").tobytes())


def test_section_tokens_add_up(spark):
    texts = ["a line\nand another\n\nlast", None, "", "one\n"]
    rows = section_token_counts(docs(spark, texts), queries.rank_file(), fields=("text", "component")).collect()
    whole = {r.doc_id: r.doc_tokens - 1 for r in pack_documents(docs(spark, [(t or "") + "\na" for t in texts]), queries.rank_file()).collect()}
    counted = Counter()
    for row in rows:
        counted[row.doc_id] += row.n_tokens
    assert counted == whole


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(4)
    items = [" ".join(rng.choices(WORDS, k=k)) for k in (5, 12, 40, 150, 600)] + [None, ""]
    texts = [" ".join([*rng.choices(WORDS, k=3_000), items[k % 5].upper(), *rng.choices(WORDS, k=500)]) for k in range(20)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contained_items(docs(spark, texts + ODD_TEXTS), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k % 5) for k in range(20)}
    assert all(r.containment == 1 for r in found)


def test_shortest_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(5)
    items = [" ".join(rng.choices(WORDS, k=5 + k % 3)) for k in range(150)]
    texts = [" ".join([*rng.choices(WORDS, k=200), item, *rng.choices(WORDS, k=200)]) for item in items]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contained_items(docs(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(150)}


def test_later_copies_of_short_texts_go(spark):
    texts = ["a", "a\nb", "a", "a\nb", "b\na", "a\nb\nc", "a\n", "", ""]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs(spark, texts)).collect()}
    assert got == {k: ("", {2: 1, 3: 2}[k]) if k in (2, 3) else (text, 0) for k, text in enumerate(texts)}


def test_later_passages_of_lines_go(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\ny", "b\nc\nd", "a\nb\nz", None, "", "r\nr\nr\nr\nr"]
    rows = docs(spark, texts)
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(rows).collect()}
    assert got == {0: ("a\nb\nc\nd", 0), 1: ("x\ny", 3), 2: ("", 3), 3: ("a\nb\nz", 0), 4: (None, 0), 5: ("", 0), 6: ("r", 4)}
    cleaned = clean_lines(rows)
    assert cleaned.columns == rows.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {k: text for k, (text, _) in got.items()}


def test_main_text_of_marked_and_unmarked_pages(spark):
    menu = "<div>Home Prices Contact About us Help Terms Privacy Jobs Press</div>"
    pages = [
        ("<nav>x</nav><article><h1>T&eacute;st</h1><p>a <b>b</b>c<br>d<div class='ad'>buy</div></article><footer>f", "Tést a bc d"),
        (menu + "<p>first own text</p><script>var a='<p>';</script>", "first own text"),
        (menu + "<p>second&nbsp;own text</p><div id=comments>so true</div>", "second own text"),
        (menu + "<p>second&nbsp;own text</p><div id=comments>so true</div>", "second own text"),
        (None, ""),
        ("", ""),
        ("plain &lt;text&gt", "plain <text>"),
    ]
    rows = [(k, "http://site.example/x", html) for k, (html, _) in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: text for k, (_, text) in enumerate(pages)}
    assert all(r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize(
    "html",
    [
        '<body><img class="banner" src=x><input type="checkbox" id="menu-toggle"><article>own text</article>',
        '<html class="menu"><body class="has-sidebar sidebar"><article>own text</article></body>',
        '<div class="no-sidebar"><article>own text</article></div>',
        '<div id="page-sidebar"><main>own text</main><div class="ad">buy</div></div>',
        '<p class="notice">sale<article>own text</article><div id="comments"><article>true</article></div>',
        '<article class="post comments-open">own text<div class="comments"><article>so very true</article></div></article>',
    ],
)
def test_names_of_other_elements_leave_the_article(html):
    assert page_text(html)[0] == "own text"


def test_names_of_other_elements_leave_unmarked_text():
    _, words, free = page_text('<body class="has-menu"><p class="ad">buy<p>own <img class="ad">text<div class="with-sidebar">too</div>')
    assert [word for word, may_be in zip(words, free, strict=True) if may_be] == ["own", "text", "too"]


def main_texts(spark, pages):
    rows = [(k, "http://site.example/x", html) for k, html in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_copies_and_quotations_stay_on_unmarked_pages(spark):
    rng = random.Random(6)
    copied, quoted, *own = (" ".join(rng.choices(WORDS, k=k)) for k in (120, 30, *[60] * 12))
    menus = [" ".join(rng.choices(WORDS, k=12)) for _ in range(4)]
    texts = [f"{copied} date {k}" for k in range(4)] + [f"{own[k]} {quoted} {own[k + 1]}" for k in (0, 2)] + own[4:]
    pages = [f"<div>{menus[k % 4]}</div><p>{text}</p>" for k, text in enumerate(texts)]
    assert main_texts(spark, pages) == texts


def test_boilerplate_inside_articles_goes(spark):
    rng = random.Random(7)
    notice, copied, *own = (" ".join(rng.choices(WORDS, k=k)) for k in (20, 90, *[50] * 6))
    texts = own + [f"{copied} date {k}" for k in range(5)]
    links = f"<nav>{own[0]}</nav>"
    pages = [f"{links}<article><p>{text}</p><div class='x'>{notice}</div></article><footer>{k}</footer>" for k, text in enumerate(texts)]
    assert main_texts(spark, pages) == texts


def test_urls_follow_listed_then_mined_rules(spark):
    # Invented addresses: those under net label the tokens that judge the others.
    urls = [f"http://h{k}.net/promo/{k}" for k in range(30)] + [f"http://h{k}.example.net/en/{k}" for k in range(30)]
    odd = [None, "no address", "http://NET", "https://a.org/promo/9", "https://a.org/en/9?x=1", "ftp://x.org/other"]
    rows = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(rows, queries.URL_RULES).collect()}
    assert {got[k].rule for k in range(30)} == {"net/"} and {got[k].rule for k in range(30, 60)} == {"example.net/en/"}
    assert [got[k].verdict for k in range(60, 66)] == ["allow", "allow", "allow", "block", "allow", "allow"]
    assert [got[k].host for k in range(60, 66)] == ["", "", "net", "a.org", "a.org", "x.org"]
    assert all(got[k].rule is None for k in range(60, 66))


def test_toxic_documents_without_their_labels(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows, labels = queries.read(spark, base, "documents"), queries.read(spark, base, "labels")
    held = labels.where("doc_id % 4 = 0")
    scored = queries.toxic_documents(rows, labels.where("doc_id % 4 <> 0")).join(held, "doc_id")
    counts = Counter((r.toxic == 1, r.is_toxic) for r in scored.select("toxic", "is_toxic").collect())
    # About one label in a hundred calls harmless text toxic, so a tenth of the toxic ones can't be found.
    assert counts[True, True] / (counts[True, True] + counts[True, False]) > 0.85
    assert counts[False, False] / (counts[False, False] + counts[False, True]) > 0.99


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        link_similar(none), remove_repeats(none), remove_repeated_lines(none), pack_documents(none, queries.rank_file()),
        section_token_counts(none, queries.rank_file()), contained_items(none, items), contained_items(docs(spark, ["x"]), items),
        link_vectors(vectors), extract_main_text(pages), judge_urls(pages, queries.URL_RULES),
    ):
        assert result.collect() == []


def test_jobs_on_rows_with_nulls_and_repeated_keys(spark, odd_dir):
    n = queries.read(spark, odd_dir, "documents").count()
    assert queries.similar_documents(spark, odd_dir).count() == n
    assert queries.bytes_without_repeats(spark, odd_dir).count() == n
    assert queries.toxicity_scores(spark, odd_dir).count() == n
    assert queries.near_vectors(spark, odd_dir).count() == queries.read(spark, odd_dir, "embeddings").count()
