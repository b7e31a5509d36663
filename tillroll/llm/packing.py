"""Packing documents into training sequences by power-of-two decomposition.

A document's token stream is cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then one per set bit of the remainder,
longest first. Each piece is a sequence of its own, so no sequence crosses
documents and none needs padding. Sequences of equal length form a bucket,
from which a trainer draws its batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import encode, load_encoding

#: Texts encoded before their pieces are handed to Spark, in characters.
SLICE_CHARS = 2_000_000


def piece_lengths(n_tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces per document, and the length of every piece in document order."""
    bits = [1 << k for k in reversed(range(longest.bit_length() - 1))]
    counts = np.stack([n_tokens // longest, *((n_tokens & bit) // bit for bit in bits)], axis=1)
    sizes = np.tile(np.array([longest, *bits]), len(n_tokens))
    return counts.sum(axis=1), np.repeat(sizes, counts.ravel())


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    longest: int = 1024,
    end_token: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cuts every document into power-of-two sequences of token ids.

    Returns one row per piece: doc_id, start (tokens of its document before
    it), length, tokens, doc_tokens (with the closing end_token), sequence_id
    and offset (always 0: a sequence is one piece). A null or empty text is
    just its end token. Rows with a null or repeated id are packed like any
    other; columns beside id and text are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            ids, streams, chars = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                ids.append(doc_id)
                streams.append(np.array([*encode(encoding, text), end_token], np.int32))
                chars += len(text)
                if chars >= SLICE_CHARS:
                    yield pieces(ids, streams)
                    ids, streams, chars = [], [], 0
            if ids:
                yield pieces(ids, streams)

    def pieces(ids: list[int], streams: list[np.ndarray]) -> pa.RecordBatch:
        totals = np.array([len(s) for s in streams], np.int64)
        per_doc, lengths = piece_lengths(totals, longest)
        ends = np.cumsum(lengths)
        before = np.repeat(np.cumsum(totals) - totals, per_doc)
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), per_doc))),
                pa.array(ends - lengths - before),
                pa.array(lengths.astype(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(streams))),
                pa.array(np.repeat(totals, per_doc)),
            ],
            names=["doc_id", "start", "length", "tokens", "doc_tokens"],
        )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, start long, length long, tokens array<int>, doc_tokens long"
    return rows.mapInArrow(cut, schema).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Stores sequences in one folder per length, so that a batch reads equal lengths only."""
    packed.write.partitionBy("length").parquet(path)
