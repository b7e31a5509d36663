"""Removal of long byte strings that occur more than once, anywhere in a corpus.

Every window of `least` bytes is filed under the smallest hash of the short
strings in it. Equal windows have the same one, so repeats can only be found
under one key, and neighbouring windows mostly share theirs: a text falls into
few fragments, each with its windows' key. Equal fragments are repeats as they
stand. Different fragments under one key meet in a task that builds a run-length
index over them and marks their long matches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.dealing import deal_groups
from tillroll.llm.run_index import repeated_positions
from tillroll.llm.tables import stored
from tillroll.llm.words import byte_codes, mix, slices, text_bytes

_U = np.uint64
#: Bytes of the short strings whose smallest hash names a window.
SEED = 32
#: Bytes of fragments that one task indexes.
GROUP_BYTES = 4_000_000


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every `width` neighbours, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def fragments(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, key, and whether the key's short string recurs inside.

    data holds the texts one after the other, beginning at bounds.
    """
    none = np.zeros(0, np.int64)
    if len(data) < least:
        return none, none, none, none.view(_U), none.astype(bool)
    hashes, reach = byte_codes(fold_case=False)[data], 1
    while reach < SEED:
        hashes = hashes[:-reach] * _U(0x9E3779B97F4A7C15 + 2 * reach) + hashes[reach:]
        reach *= 2
    hashes = mix(hashes)
    width = least - SEED + 1
    keys = _extreme(hashes, width, np.minimum)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(keys)]
    whole = np.arange(len(keys)) + least <= bounds[1:][row]
    keys = np.where(whole, keys, _U(0))
    turns = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(whole & np.append(True, turns))
    last = np.flatnonzero(whole & np.append(turns, True))
    # Strings that name a window, and stand again before all windows with them have passed.
    padded = np.concatenate([np.zeros(width - 1, _U), keys, np.zeros(width - 1, _U)])
    named = np.flatnonzero(_extreme(padded, width, np.maximum) == hashes)
    close = hashes[named[1:]][(hashes[named[1:]] == hashes[named[:-1]]) & (np.diff(named) <= width)]
    recurs = np.isin(keys[starts], close)
    return row[starts], starts - bounds[row[starts]], last - starts + 1, keys[starts], recurs


def file_fragments(rows: DataFrame, least: int) -> DataFrame:
    """place, start, windows, key, digest and recurs of every fragment of every text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1), 2_000_000):
                data, bounds = text_bytes(batch.column(1).slice(first, last - first))
                row, start, windows, keys, recurs = fragments(data, bounds, least)
                raw = memoryview(data)
                begin = bounds[row] + start
                digests = [
                    hashlib.blake2b(raw[a:b], digest_size=16).digest()
                    for a, b in zip(begin.tolist(), (begin + windows + least - 1).tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first).take(pa.array(row)),
                        pa.array(start.astype(np.int64)),
                        pa.array(windows.astype(np.int64)),
                        pa.array(keys.view(np.int64)),
                        pa.array(digests, pa.binary()),
                        pa.array(recurs),
                    ],
                    names=["place", "start", "windows", "key", "digest", "recurs"],
                )

    schema = "place binary, start long, windows long, key long, digest binary, recurs boolean"
    return rows.select("place", "text").mapInArrow(cut, schema)


def repeated_spans(rows: DataFrame, least: int, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """place and its spans (from, to) in bytes, which may overlap, for texts under a unique binary place."""
    filed = stored(file_fragments(rows, least), "fragments")
    different = filed.groupBy("key", "digest").agg(
        F.count("*").alias("copies"),
        F.max("recurs").alias("recurs"),
        F.min(F.struct("place", "start", "windows")).alias("first"),
    )
    keys = different.groupBy("key").agg(
        F.count("*").alias("kinds"), F.sum("copies").alias("all"), F.max("recurs").alias("some")
    )
    telling = keys.where("all > 1 or some").select("key", "kinds")
    different = stored(different.join(telling, "key"), "different-fragments")
    again = different.where("copies > 1").select(
        "digest", F.array(F.struct(F.lit(0).cast("long").alias("a"), (F.col("first.windows") + least - 1).alias("b"))).alias("spans")
    )
    open_ones = different.where("kinds > 1 or (copies = 1 and recurs)").select(
        "key", "digest", "first.*", (F.col("first.windows") + least).alias("weight")
    )
    dealt = deal_groups(open_ones, "key", "digest", "weight", group_bytes)
    texts = rows.join(dealt, "place").select(
        "task",
        "digest",
        F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, (F.col("windows") + least - 1).cast("int")).alias("part"),
    )

    def index(table: pa.Table) -> pa.Table:
        parts = [x.as_py() for x in table.column("part")]
        found = repeated_positions(parts, least)
        hit = [k for k, spans in enumerate(found) if len(spans)]
        spans = [[{"a": int(a), "b": int(b)} for a, b in found[k]] for k in hit]
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.table({"digest": table.column("digest").take(pa.array(hit, pa.int64())), "spans": pa.array(spans, kind)})

    matched = texts.groupBy("task").applyInArrow(index, "digest binary, spans array<struct<a:long,b:long>>")
    once = different.where("copies = 1").select("digest")
    marks = again.unionAll(matched.join(once, "digest", "left_semi"))
    return (
        filed.select("place", "start", "digest")
        .join(marks, "digest")
        .select("place", F.transform("spans", lambda s: F.struct((F.col("start") + s.a).alias("a"), (F.col("start") + s.b).alias("b"))).alias("spans"))
        .groupBy("place")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def remove_repeats(
    docs: DataFrame,
    least: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Cuts every byte that lies in a string of `least` bytes which also starts anywhere else.

    Texts are judged as UTF-8 bytes, whole and before anything is removed; all
    occurrences go, the first one too, and occurrences may overlap. Returns
    doc_id, n_bytes, removed (the maximal runs from, to) and kept, the bytes that
    are left, which may begin or end inside a character. A null or empty text has
    no bytes. Equal rows under one id, or under none, repeat each other like any
    others. Other columns are left out.
    """
    if least < SEED:
        raise ValueError(f"least must be {SEED} bytes or more, not {least}")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    identity = F.unhex(F.md5(F.concat_ws("\0", F.coalesce(F.col(id_column).cast("string"), F.lit("-")), text)))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), identity.alias("place"))
    spans = repeated_spans(rows, least, group_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text")):
                part = batch.slice(first, last - first)
                sizes, removed, kept = [], [], []
                for value, found in zip(part.column("text"), part.column("spans"), strict=True):
                    raw = value.as_buffer().to_pybytes() if value.as_buffer() else b""
                    runs = merged(found.values) if found.is_valid else []
                    edges = [0, *(x for run in runs for x in run), len(raw)]
                    sizes.append(len(raw))
                    removed.append([{"from": a, "to": b} for a, b in runs])
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                run = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, run), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept"],
                )

    return rows.join(spans, "place", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<`from`:long,`to`:long>>, kept binary"
    )


def merged(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Overlapping and touching (a, b) joined, in order."""
    begin = spans.field("a").to_numpy()
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(spans.field("b").to_numpy()[order])
    heads = np.flatnonzero(np.concatenate([[True], begin[1:] > reach[:-1]]))
    return list(zip(begin[heads].tolist(), reach[np.append(heads[1:], len(reach)) - 1].tolist(), strict=True))
