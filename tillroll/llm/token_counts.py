"""Token counts per section, from one encoding of the whole document.

Encoding sections one by one counts other tokens than training sees, because
merges depend on what stands around them. Here a document is encoded once; each
token keeps the span of text it stands for, and spans are joined to sections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import encode, load_encoding, token_widths

SECTION_ROWS = 100_000


def section_spans(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which the lines of a UTF-8 text begin, and its end.

    A line owns its line feed, so that lines cover the text without gaps.
    """
    after_feeds = np.flatnonzero(data == 10) + 1
    inner = after_feeds[after_feeds < len(data)]
    return np.concatenate([[0], inner, [len(data)]])


def section_token_counts(
    docs: DataFrame,
    rank_file: str,
    fields: tuple[str, ...] = ("text",),
    crossing: str = "start",
    id_column: str = "doc_id",
) -> DataFrame:
    """Tokens of every line of every field, attributed from one encoding per document.

    The fields are joined by a line feed, in the order given, and encoded as one
    text. A token belongs to the section that holds its first byte; with
    crossing="end", to the one that holds its last. So each token counts once,
    and a document's sections add up to its tokens.

    Returns doc_id, field, section (0-based within its field), char_start and
    char_end (code points of the joined text), n_tokens, and n_crossing: tokens
    counted here that reach into another section. A null field counts as empty;
    an empty field is one section without text. Null and repeated ids are
    counted row by row; other columns are left out.
    """
    if crossing not in ("start", "end"):
        raise ValueError(f"crossing must be 'start' or 'end', not {crossing!r}")
    names = ["doc_id", "field", "section", "char_start", "char_end", "n_tokens", "n_crossing"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, widths = load_encoding(rank_file), token_widths(rank_file)
        for batch in batches:
            parts: list[list[np.ndarray]] = [[] for _ in names[1:]]
            ids: list[int | None] = []
            columns = [batch.column(1 + k) for k in range(len(fields))]
            for row, doc_id in enumerate(batch.column(0).to_pylist()):
                texts = [column[row].as_py() or "" for column in columns]
                found = count_one(encoding, widths, texts)
                ids += [doc_id] * len(found[0])
                for part, values in zip(parts, found, strict=True):
                    part.append(values)
                if len(ids) >= SECTION_ROWS:
                    yield rows(ids, parts)
                    ids, parts = [], [[] for _ in names[1:]]
            if ids:
                yield rows(ids, parts)

    def count_one(encoding, widths: np.ndarray, texts: list[str]) -> tuple[np.ndarray, ...]:
        raw = "\n".join(texts).encode()
        data = np.frombuffer(raw, np.uint8)
        bounds, field_of, section_of, at = [], [], [], 0
        for k, text in enumerate(texts):
            size = len(text.encode()) + (k < len(texts) - 1)
            starts = at + section_spans(data[at : at + size])[:-1]
            bounds.append(starts)
            field_of.append(np.full(len(starts), k))
            section_of.append(np.arange(len(starts)))
            at += size
        edges = np.concatenate([*bounds, [len(data)]])
        spans = widths[np.array(encode(encoding, raw.decode()), np.int64)]
        ends = np.cumsum(spans)
        first, last = ends - spans, ends - 1
        held = np.searchsorted(edges[:-1], first if crossing == "start" else last, side="right") - 1
        other = np.searchsorted(edges[:-1], last if crossing == "start" else first, side="right") - 1
        n = len(edges) - 1
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[edges]
        return (
            np.concatenate(field_of),
            np.concatenate(section_of),
            chars[:-1],
            chars[1:],
            np.bincount(held, minlength=n),
            np.bincount(held[held != other], minlength=n),
        )

    def rows(ids: list, parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        field_of, *numbers = (np.concatenate(part) for part in parts)
        columns = [pa.array(ids, pa.int64()), pa.array(list(fields)).take(pa.array(field_of))]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array(x.astype(np.int64)) for x in numbers)], names=names)

    chosen = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        *(F.col(name).cast("string").alias(f"field_{k}") for k, name in enumerate(fields)),
    )
    schema = (
        "doc_id long, field string, section long, char_start long, char_end long, n_tokens long, n_crossing long"
    )
    return chosen.mapInArrow(count, schema)
