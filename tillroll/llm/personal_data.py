"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Four listed patterns (e-mail address, IPv4 address, payment card, international
phone number) are always reported. Further spans, such as account numbers,
national phone numbers or a card standing among other digits, are reported when
their score reaches a threshold.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double, listed: boolean>>"
#: Score from which a span beside the listed patterns is reported.
REPORT_FROM = 0.6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats keep the search linear on long runs; the classes around them don't overlap, so nothing is lost.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_PARTS = re.compile(r"[^ ]+")

_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+")
_NATIONAL_PHONE = re.compile(r"(?<![0-9+(])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])")
_SPELLED_EMAIL = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63})+"
)
#: Length of a bank account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15,
    "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19,
    "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}

#: Characters before and after a span whose words speak for or against it.
CONTEXT_CHARS = 40
_WORD = re.compile(r"[^\W\d_]+")
SPEAKS_FOR = {
    "email": {"mail", "email", "contact", "write", "kontakt", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "client", "login", "adresse"},
    "card": {"card", "credit", "debit", "visa", "mastercard", "amex", "payment", "karte", "kreditkarte", "carte", "tarjeta"},
    "phone": {
        "phone", "telephone", "tel", "call", "mobile", "cell", "fax", "whatsapp", "sms", "telefon", "handy", "anruf",
        "téléphone", "portable", "appelez", "teléfono", "móvil", "llame",
    },
    "iban": {"iban", "account", "bank", "transfer", "konto", "compte", "cuenta"},
}
SPEAKS_AGAINST = {
    "isbn", "issn", "doi", "version", "release", "build", "order", "invoice", "article", "item", "part", "serial",
    "tracking", "sku", "ean", "bestellnummer", "rechnung", "artikel", "commande", "facture", "pedido", "factura",
}
FOR, AGAINST = 0.3, 0.3


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    listed: bool


def passes_luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, makes the digit sum a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an account number without spaces leaves 1 when divided by 97, letters counting from 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _is_card(text: str, least: int = 14) -> bool:
    # A run of digits may be as long as the text; only a short one is worth reading.
    return len(text) <= 37 and least <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses: for every @ with a domain, the name reaches back to the last address at most."""
    found, after = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            after = match.end()
            found.append((start, after))
    return found


def listed_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans of the four listed patterns, and what had their form but failed their check."""
    passed, failed = [("email", *span) for span in _emails(text)], []
    for match in _IP.finditer(text):
        parts = (part.lstrip("0") for part in match.group().split("."))
        fits = all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
        (passed if fits else failed).append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        (passed if _is_card(match.group()) else failed).append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        fits = 10 <= sum(map(len, _DIGITS.findall(match.group()))) <= 15
        (passed if fits else failed).append(("phone", *match.span()))
    return passed, failed


def _cards_within(text: str, start: int, end: int):
    """Cards among other digits: whole groups of digits that together pass the check, leftmost first."""
    groups = [match.span() for match in _DIGITS.finditer(text, start, end)]
    k = 0
    while k < len(groups):
        n, last = 0, k
        while last < len(groups) and (n := n + groups[last][1] - groups[last][0]) <= 19:
            if n >= 13 and _is_card(text[groups[k][0] : groups[last][1]], least=13):
                yield groups[k][0], groups[last][1]
                k = last
                break
            last += 1
        k += 1


def _phone_within(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The phone number that further digits follow: as many parts as make at most 15 digits."""
    n, last = 0, None
    for part in _PARTS.finditer(text, start, end):
        n += len(_digits(part.group())) if part.end() - part.start() <= 40 else 16
        if n > 15:
            break
        if n >= 10:
            last = part.end()
    return None if last is None else (start, last)


def further_spans(text: str, failed: list[tuple[str, int, int]]):
    """Proposals beside the listed patterns, confirmed where their kind has a checksum, with a first score."""
    for match in _IBAN.finditer(text):
        size, at = IBAN_LENGTHS.get(match.group()[:2], 0), match.start()
        end, held = at, 0
        while end < match.end() and held < size:
            held += text[end] != " "
            end += 1
        if size and held == size and not text[end : end + 1].isalnum() and passes_mod_97(text[at:end].replace(" ", "")):
            yield "iban", at, end, 0.9
    for kind, start, end in failed:
        if kind == "card":
            for a, b in _cards_within(text, start, end):
                yield kind, a, b, 0.7 if len(_digits(text[a:b])) > 13 else 0.4
        elif kind == "phone" and (found := _phone_within(text, start, end)):
            yield kind, *found, 0.7
    for match in _SPELLED_EMAIL.finditer(text):
        yield "email", *match.span(), 0.7
    for match in _NATIONAL_PHONE.finditer(text):
        if 9 <= len(_digits(match.group())) <= 12:
            yield "phone", *match.span(), 0.5 if match.group()[0] == "(" else 0.4


def in_context(text: str, kind: str, start: int, end: int, score: float) -> float:
    """The score, raised by a nearby word that names the kind and lowered by one that names another number."""
    near = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = {word.lower() for word in _WORD.findall(near)}
    score += FOR * bool(words & SPEAKS_FOR[kind]) - AGAINST * bool(words & SPEAKS_AGAINST)
    return round(min(max(score, 0.0), 1.0), 2)


def personal_spans(text: str | None) -> list[Span]:
    """All reported spans of a text, by start and kind."""
    if not text:
        return []
    passed, failed = listed_spans(text)
    found = [Span(kind, a, b, in_context(text, kind, a, b, 0.8), True) for kind, a, b in passed]
    taken = sorted((a, b) for _, a, b in passed)
    further = []
    for kind, a, b, first in further_spans(text, failed):
        score = in_context(text, kind, a, b, first)
        if score >= REPORT_FROM:
            further.append(Span(kind, a, b, score, False))
    # Where proposals overlap, the surer one stays, and a listed span before any other.
    at, reach = 0, 0
    free = []
    for span in sorted(further, key=lambda s: s.start):
        while at < len(taken) and taken[at][0] < span.end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach > span.start:
            continue
        if free and free[-1].end > span.start:
            if free[-1].score >= span.score:
                continue
            free.pop()
        free.append(span)
    return sorted(found + free, key=lambda s: (s.start, KINDS.index(s.kind)))


def personal_spans_column(text: Column) -> Column:
    """The spans of a text column: kind, start, end (code points, end exclusive), score, and whether a listed pattern."""

    @F.arrow_udf(SPANS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        rows = [[span._asdict() for span in personal_spans(text.as_py())] for text in texts]
        return pa.array(rows, _ARROW_SPANS)

    return find(text)


_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("listed", pa.bool_())])
)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The personal data in every whole text: doc_id and spans (see personal_spans_column).

    Every row gives one row, also with a null or repeated id. A null or empty
    text has no spans. Columns beside id and text are left out.
    """
    return docs.select(
        F.col(id_column).alias("doc_id"), personal_spans_column(F.col(text_column)).alias("spans")
    )


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with every reported span replaced by its kind in brackets.

    Overlapping spans become one, named after the first. Null texts stay null.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([None if t.as_py() is None else masked(t.as_py()) for t in texts], pa.string())

    return docs.withColumns({text_column: mask(F.col(text_column))})


def masked(text: str) -> str:
    parts, after = [], 0
    for span in personal_spans(text):
        if span.start >= after:
            parts += [text[after : span.start], f"[{span.kind}]"]
        after = max(after, span.end)
    return "".join([*parts, text[after:]])
