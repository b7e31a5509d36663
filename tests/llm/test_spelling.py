"""Spelling groups against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tillroll.llm import spelling
from tillroll.llm.spelling import letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_all_pairs(counts: Counter) -> dict:
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        if others and words[best := min(others, key=lambda v: (-words[v], v))] >= 5 * words[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def made_up_counts(rng: random.Random) -> Counter:
    counts = Counter({"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "ñandúes": 40, "ñandues": 8, "short": 90, "rarely": 4})
    for _ in range(40):
        word = "".join(rng.choices("abé", k=rng.randrange(6, 12)))
        counts[word] += rng.choice([5, 6, 30, 200])
        for _ in range(6):
            at = rng.randrange(len(word) + 1)
            counts[word[:at] + rng.choice(["", "a", "b"]) + word[at + rng.randrange(2) :]] += rng.choice([5, 7, 40])
    return counts


def found(spark, counts: Counter) -> dict:
    runs = spark.createDataFrame([(w, n) for w, n in counts.items()], "run string, n int")
    runs = runs.selectExpr("run", "explode(sequence(1, n)) as word")  # a clashing column
    return {row[0]: tuple(row[1:]) for row in spelling_variants(runs).collect()}


def test_variants_match_all_pairs(spark):
    counts = made_up_counts(random.Random(5))
    assert found(spark, counts) == by_all_pairs(counts)


def test_large_files_split_over_tasks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 20)
    monkeypatch.setattr(spelling, "SLICE_WORDS", 7)
    counts = made_up_counts(random.Random(6))
    assert found(spark, counts) == by_all_pairs(counts)


def test_chains_of_forms_lead_to_one_root(spark):
    counts = Counter({"marketing"[:6] + "x" * k: 5 * 6**k for k in range(5)})
    assert {row[1] for row in found(spark, counts).values()} == {"marketxxxx"}


def test_runs_of_letters(spark):
    texts = [None, "", "It's ÀÉ-bc 12 ×÷ ŒUVRE", "z" * 50_000, "İi"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.run) for r in letter_runs(docs).collect())
    lowered = [(k, re.sub("[A-Z]", lambda m: m.group().lower(), run)) for k, t in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert got == sorted(lowered)


def test_no_words(spark):
    assert found(spark, Counter({"abc": 9})) == {}
    nothing = spark.createDataFrame([(None,), ("two words",), ("日本語日本語",)] * 6, "run string")
    assert spelling_variants(nothing).count() == 0


def test_pairs_of_a_sorted_list():
    words = sorted([b"abcdef", b"abcdeg", b"abcdefg", b"abxdef", b"abcxdef"], key=lambda w: w.ljust(7, b"\0"))
    letters = np.frombuffer(b"".join(w.ljust(7, b"\0") for w in words), np.uint8).reshape(-1, 7)
    pairs = {(words[a], words[b]) for a, b in zip(*spelling.one_edit_pairs(letters, 2), strict=True)}
    assert pairs == {(a, b) for a in words if len(a) == 6 for b in words if one_edit(a.decode(), b.decode())}
