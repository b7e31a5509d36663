"""The corpus pipeline from documents to sequences, and text jobs against plain counts. All rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tillroll.llm import near_vectors, queries
from tillroll.llm.decontamination import contained_items, drop_contaminated
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.main_text import extract_main_text
from tillroll.llm.near_vectors import link_vectors
from tillroll.llm.token_counts import section_token_counts
from tillroll.llm.tokens import encode, load_encoding
from tillroll.workspace import shared_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def shingles(text, size=5):
    held = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(held[k : k + size]) for k in range(max(1, len(held) - size + 1))} if held else set()


def corpus(spark, folder, texts, labels, items):
    rows = [(k, t, "en", None, None if t is None else len(t)) for k, t in texts.items()]
    for name, data, schema in (
        ("documents", rows, SCHEMA),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", items, "item_id long, text string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_keeps_clean_documents_and_every_token(spark, tmp_path):
    rng = random.Random(4)
    texts = {k: words(rng, 40) for k in range(60)}
    item = words(rng, 20)
    for k in range(60, 100):  # toxic ones share insults
        texts[k] = f"{words(rng, 20)} zorgle blimpf {words(rng, 10)}"
    passage = "\n".join(words(rng, 20) for _ in range(4))
    texts |= {
        100: None, 101: "", 102: texts[0], 103: f"{texts[1]} extra", 104: f"{words(rng, 30)} {item} {words(rng, 30)}",
        105: f"{words(rng, 30)}\n{passage}\n{words(rng, 30)}", 106: f"{words(rng, 30)}\n{passage}\n{words(rng, 30)}", 107: "x",
    }
    labels = [(k, 1, int(k >= 60)) for k in [*range(45), *range(60, 90)]]
    folder = corpus(spark, tmp_path, texts, labels, [(1, item), (2, None), (3, "x y")])
    root = Path(shared_root(spark)) / "tillroll" / spark.sparkContext.applicationId
    before = set(root.glob("*"))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert [path.name.split("-")[0] for path in set(root.glob("*")) - before] == ["packing"]
    kept = {row.doc_id for row in packed}
    # Near copies and leaks go. Of a passage or a whole text of one line, the later copy is cut, which may leave nothing.
    assert kept == set(texts) - set(range(60, 100)) - {103, 104}
    left = texts | {102: "", 106: "\n".join(line for line in texts[106].split("\n") if line not in passage.split("\n"))}
    encoding = load_encoding(queries.rank_file())
    for doc_id in kept:
        pieces = sorted((row.start, row.tokens) for row in packed if row.doc_id == doc_id)
        assert [t for _, tokens in pieces for t in tokens] == [*encode(encoding, left[doc_id]), 0]


@pytest.mark.parametrize("texts", [{}, {1: "some words", 2: None}])
def test_pipeline_without_labels_loses_nothing(spark, tmp_path, texts):
    packed = corpus_pipeline.run(spark, corpus(spark, tmp_path, texts, [], []))
    assert {row.doc_id for row in packed.collect()} == set(texts)


def test_benchmark_search_equals_a_comparison_of_all(spark):
    rng = random.Random(9)
    items = [words(rng, n) for n in (1, 2, 3, 4, 5, 6, 7, 9, 12, 30, 80, 200)] + [None, "", " "]
    texts = [None, "", *items]
    for _ in range(80):
        item = (rng.choice(items) or "").split()
        if len(item) > 12 and rng.random() < 0.4:
            item[rng.randrange(len(item))] = "other"
        texts.append(f"{words(rng, rng.randrange(300))} {' '.join(item)}  {words(rng, rng.randrange(300))}".upper())
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            size = min(5, len((item or "").split()))
            own = shingles(item, size) if size else set()
            if own and len((text or "").split()) >= size and len(own & shingles(text, size)) >= 0.8 * len(own):
                want.add((d, i, len(own), len(own & shingles(text, size))))
    got = contained_items(docs, bench)
    assert {tuple(r)[:4] for r in got.collect()} == want
    # A phrase of a few words doesn't cost a long document its place.
    few = spark.createDataFrame([(0, items[1])], "item_id long, text string")
    assert drop_contaminated(docs, few).count() == len(texts) - sum(t == items[1] for t in texts)


def test_repeated_lines_equal_a_plain_search(spark):
    rng = random.Random(6)
    texts = [None, "", "a", "a", "a\nb", "a\nb"] + ["\n".join(rng.choices("abcd", k=rng.randrange(1, 12))) for _ in range(120)]
    seen, want = set(), []
    for text in texts:
        lines = [] if text is None else text.split("\n")
        size = min(3, len(lines))
        windows = [(*lines[k : k + size],) for k in range(len(lines) - size + 1)] if lines else []
        gone = set()
        for k, window in enumerate(windows):
            if window in seen:
                gone |= set(range(k, k + size))
            seen.add(window)
        want.append((len(lines), len(gone), None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)))
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_removed int")
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_repeated_lines(docs).collect()}
    assert [got[k] for k in range(len(texts))] == want


@pytest.mark.parametrize("crossing", ["start", "end"])
def test_tokens_belong_to_the_line_they_begin_or_end_in(spark, crossing):
    text = "one  two\n\n\n  three four\nñandú ñandú\n\tend\n"
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, section string")
    encoding = load_encoding(queries.rank_file())
    bounds = [0, *(m.end() for m in re.finditer("\n", text))]
    sections = [(a, b) for a, b in zip(bounds, [*bounds[1:], len(text)], strict=True) if b > a]
    counts, crossed, at = Counter(), Counter(), 0
    for token in encode(encoding, text):
        size = len(encoding.decode_single_token_bytes(token))
        first, last = (next(k for k, (a, b) in enumerate(sections) if len(text[:b].encode()) > x) for x in (at, at + size - 1))
        own = first if crossing == "start" else last
        counts[own] += 1
        crossed[own] += first != last
        at += size
    got = section_token_counts(docs, queries.rank_file(), crossing=crossing).collect()
    found = {r.section: (r.char_start, r.char_end, r.n_tokens, r.n_crossing) for r in got if r.char_end > r.char_start}
    assert found == {k: (*span, counts[k], crossed[k]) for k, span in enumerate(sections)}


def test_many_equal_cells_fit_in_slices(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SLICE_VECTORS", 7)
    rng = random.Random(1)
    rows = [(k, [1.0, rng.random() / 50, rng.random() / 50], 5) for k in range(60)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}


@pytest.mark.parametrize("group_pages", [2_000, 20])
def test_articles_lose_what_only_their_host_repeats(spark, group_pages):
    rng = random.Random(3)
    notice, common = words(rng, 15), words(rng, 15)
    rows, want = [], {}
    for k in range(90):
        host, own = ("large.example", "other.example", "third.example")[max(0, k - 68) // 11], words(rng, 40)
        text = f"{own} {common}" if k % 3 else own
        rows.append((k, f"http://{host}/{k}", f"<article>{text}<p>{notice if k < 69 else ''}</article>", "x", True))
        want[k] = text
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, marked boolean")
    got = extract_main_text(pages, group_pages=group_pages).collect()
    assert {row.page_id: row.text for row in got} == want


def test_few_pages_of_a_large_host_show_boilerplate(spark):
    rng = random.Random(8)
    notice, menu = words(rng, 20), words(rng, 12)
    texts = [words(rng, 40) for _ in range(600)]
    pages = [f"<article>{text}<p>{'' if k % 25 else notice}</article>" for k, text in enumerate(texts[:300])]
    pages += [f"<div>{'' if k % 100 else menu}</div><p>{text}" for k, text in enumerate(texts[300:])]
    rows = [(k, "http://large.example/", html) for k, html in enumerate(pages)]
    rows = spark.createDataFrame(rows, "page_id long, url string, html string")
    for size in (2_000, 30):
        got = {row.page_id: row.text for row in extract_main_text(rows, group_pages=size).collect()}
        assert [got[k] for k in range(600)] == texts
