"""Personal data against plain regular expressions and planted spans. All addresses and numbers are made up."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm.personal_data import find_personal_data, mask_personal_data, masked, passes_luhn, passes_mod_97, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def listed_by_pattern(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if kind == "ip" and max(map(int, match.group().split("."))) > 255:
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((kind, *match.span()))
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_listed_spans_match_the_plain_patterns():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "255", "256", "007", "(", "4111 1111 1111 1111", "+1 555 010 9999", "x@y.zz", "é"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 25)))
        assert [tuple(s[:3]) for s in personal_spans(text) if s.listed] == listed_by_pattern(text), text


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("IBAN DE89 3704 0044 0532 0130 00 please", "iban", "DE89 3704 0044 0532 0130 00"),
        ("pay to GB82WEST12345698765432.", "iban", "GB82WEST12345698765432"),
        ("numbers 4111111111111111 5500000000000004 follow", "card", "5500000000000004"),
        ("call +1 (555) 010-7713 203.0.113.9 now", "phone", "+1 (555) 010-7713"),
        ("Tel: (030) 5550 1234", "phone", "(030) 5550 1234"),
        ("write to jo.doe [at] example [dot] org", "email", "jo.doe [at] example [dot] org"),
    ],
)
def test_further_spans(text, kind, value):
    assert (kind, value) in [(s.kind, text[s.start : s.end]) for s in personal_spans(text) if not s.listed]


@pytest.mark.parametrize(
    "text",
    ["IBAN DE88 3704 0044 0532 0130 00", "order 030-5550-1234", "ISBN 978 0306 40615", "numbers 4111111111111112 5500000000000005 follow", "a @ b", ""],
)
def test_what_fails_its_check_or_context_is_left_alone(text):
    assert personal_spans(text) == []


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111121")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97("GB82WEST12345698765423")


def test_long_runs_take_linear_time():
    for piece in ("a", "1", "1.", "1 ", "+1 ", "a@", "A1", ".", "a@b.c"):
        personal_spans(piece * 50_000)


def test_tables_keep_their_rows_and_columns(spark):
    texts = [None, "", "mail a@b.cc or c@d.ee", "mail a@b.cc or c@d.ee", "nothing"]
    docs = spark.createDataFrame([(None if k == 3 else k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = find_personal_data(docs).collect()
    assert sorted(len(row.spans) for row in got) == [0, 0, 0, 2, 2]
    cut = mask_personal_data(docs)
    assert cut.columns == docs.columns
    assert [row.text for row in cut.collect()] == [None, "", "mail [email] or [email]", "mail [email] or [email]", "nothing"]
    assert find_personal_data(docs.where("false")).count() == 0
    assert masked("x 4111 1111 1111 1111") == "x [card]"
