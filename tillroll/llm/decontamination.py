"""Finding benchmark items inside training documents.

A MinHash signature compares whole sets, so a short item drowns in a long
document. Items are therefore partitioned by size, and for each size a document
is seen as overlapping windows of about twice that size: an item that a document
holds lies whole in one of them and makes up much of it. Windows that share a
signature value with an item are candidates; each is verified by the exact
share of the item's shingles that the document holds. The shortest items drown
even in the smallest window and are looked up by their shingles; items of fewer words
than a shingle, as a run of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mix, shingle_hashes, slices, word_hashes

#: Shingles in the smallest window block; size classes double from here.
BASE_BLOCK = 8
#: Items of up to so many shingles are candidates wherever one of these stands.
FEW = 3
#: Hash functions, for longer items: one held at the threshold is missed with a chance below 1 in 500, a whole one below 1 in 5,000.
SIGNATURE = 32
#: Characters of benchmark text compared in one pass over the documents.
PASS_CHARS = 20_000_000
_U = np.uint64
_SALTS = mix(np.arange(1, SIGNATURE + 1, dtype=_U) * _U(0xD6E8FEB86659FD93)) | _U(1)


class ItemIndex:
    """A bounded set of items: the shingles of the shortest, and the others' signatures, partitioned by size."""

    def __init__(self, ids: list[int], texts: list[str | None], shingle: int, phrases: bool):
        column = pa.array(texts, pa.string())
        runs, bounds = shingle_hashes(column, shingle)
        self.sets = [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.ids = ids
        sizes = np.array([len(s) for s in self.sets], np.int64)
        # By number of words: the items that are shorter than a shingle, ordered by the hash of their words.
        self.phrases = {}
        n_words = np.diff(word_hashes(column)[1])
        for size in sorted(set(n_words[(n_words > 0) & (n_words < shingle)].tolist())) if phrases else ():
            members = np.flatnonzero(n_words == size)
            held = shingle_hashes(column.take(pa.array(members)), size)[0]
            self.phrases[size] = (members[np.argsort(held)], np.sort(held))
            sizes[members] = 0
        few = np.flatnonzero((sizes > 0) & (sizes <= FEW))
        held = np.concatenate([np.zeros(0, _U), *(self.sets[i] for i in few)])
        order = np.argsort(held)
        self.few = (np.repeat(few, sizes[few])[order], held[order], np.zeros(1 << 16, bool))
        self.few[2][held >> _U(48)] = True
        level = np.ceil(np.log2(np.maximum(sizes, 1) / BASE_BLOCK)).clip(0).astype(int)
        self.classes = {}
        for k in sorted(set(level[sizes > FEW].tolist())):
            members = np.flatnonzero((level == k) & (sizes > FEW))
            least = np.array([[(self.sets[i] * salt).min() for i in members] for salt in _SALTS])
            order = np.argsort(least, axis=1)
            ranked = np.take_along_axis(least, order, axis=1)
            marks = np.zeros((SIGNATURE, 1 << 16), bool)
            for m in range(SIGNATURE):
                marks[m, ranked[m] >> _U(48)] = True
            self.classes[k] = (members[order], ranked, marks)

    def phrases_in(self, texts: pa.Array) -> set[tuple[int, int]]:
        """(document row, item) pairs where the item's few words stand one after the other."""
        found = set()
        for size, (members, held) in self.phrases.items():
            runs, bounds = shingle_hashes(texts, size)
            low, high = (np.searchsorted(held, runs, side=side) for side in ("left", "right"))
            at = np.flatnonzero(high > low)
            rows = np.searchsorted(bounds, at, side="right") - 1
            for row, a, b in set(zip(rows.tolist(), low[at].tolist(), high[at].tolist(), strict=True)):
                found.update((row, int(item)) for item in members[a:b])
        return found

    def candidates(self, runs: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(document row, item) pairs that share a short item's shingle, or a signature value in some window."""
        found = set()
        members, held, marks = self.few
        if len(held):
            maybe = np.flatnonzero(marks[runs >> _U(48)])
            low, high = (np.searchsorted(held, runs[maybe], side=side) for side in ("left", "right"))
            owner = np.searchsorted(bounds, maybe, side="right") - 1
            for row, a, b in zip(owner[high > low], low[high > low], high[high > low], strict=True):
                found.update((int(row), int(i)) for i in members[a:b])
        blocks = -(-np.diff(bounds) // BASE_BLOCK)
        rows = np.repeat(np.arange(len(blocks)), blocks)
        if not len(rows) or not self.classes:
            return found
        place = np.arange(len(rows)) - (np.cumsum(blocks) - blocks)[rows]
        starts = bounds[rows] + place * BASE_BLOCK
        levels = [(starts, rows, rows[1:] == rows[:-1])]
        for _ in range(max(self.classes)):  # pairs of neighbouring blocks of a document make the next size
            heads = np.flatnonzero(place % 2 == 0)
            rows, place = rows[heads], place[heads] // 2
            levels.append((heads, rows, rows[1:] == rows[:-1]))
        for m, salt in enumerate(_SALTS):
            least = runs * salt
            for k, (heads, owner, same) in enumerate(levels):
                least = np.minimum.reduceat(least, heads)
                if k not in self.classes:
                    continue
                members, ranked, marks = self.classes[k]
                window = least.copy()
                window[:-1][same] = np.minimum(least[:-1], least[1:])[same]
                maybe = np.flatnonzero(marks[m][window >> _U(48)])
                low = np.searchsorted(ranked[m], window[maybe])
                high = np.searchsorted(ranked[m], window[maybe], side="right")
                for at, a, b in zip(maybe[high > low], low[high > low], high[high > low], strict=True):
                    found.update((int(owner[at]), int(i)) for i in members[m][a:b])
        return found


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle: int = 5,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
    phrases: bool = True,
) -> DataFrame:
    """Documents that hold at least `threshold` of an item's distinct word shingles.

    Returns doc_id, item_id, n_shingles (the item's), n_found and containment,
    one row per document and item. Words are lower-cased. An item of fewer words
    than a shingle counts as one shingle and is found wherever its words stand one after
    the other; without phrases, only in a text that has no other words. Items
    or documents that are null, empty or white space match nothing. Equal items
    and repeated documents each get their rows. Other columns are left out.

    Items are compared in passes of bounded size, each against all documents.
    """
    texts = items.select(F.col(item_column).cast("long").alias("item_id"), F.col(text_column).alias("text"))
    chars = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    passes = 1 + chars // PASS_CHARS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, item_id long, n_shingles long, n_found long"

    def one_pass(number: int) -> DataFrame:
        block = (texts.where(part == number) if passes > 1 else texts).toPandas()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex(block["item_id"].tolist(), block["text"].tolist(), shingle, phrases)
        )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, last in slices(batch.column(1)):
                    part = batch.slice(first, last - first)
                    yield verified(index.value, part)

        def verified(held: ItemIndex, part: pa.RecordBatch) -> pa.RecordBatch:
            runs, bounds = shingle_hashes(part.column(1), shingle)
            out: list[tuple[int, int, int, int]] = []
            for row, item in sorted(held.candidates(runs, bounds)):
                own = held.sets[item]
                n_found = int(np.isin(own, runs[bounds[row] : bounds[row + 1]]).sum())
                if n_found >= threshold * len(own):
                    out.append((part.column(0)[row].as_py(), held.ids[item], len(own), n_found))
            out += [(part.column(0)[row].as_py(), held.ids[item], 1, 1) for row, item in sorted(held.phrases_in(part.column(1)))]
            columns = zip(*out, strict=True) if out else ([], [], [], [])
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "n_shingles", "n_found"]
            )

        return rows.mapInArrow(search, schema)

    found = reduce(DataFrame.unionAll, map(one_pass, range(passes)))
    return found.withColumn("containment", F.col("n_found") / F.col("n_shingles"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents, all columns, that hold no item; see contained_items.

    An item of fewer words than a shingle stands in too many innocent texts to give
    them up for it, so only a text that is nothing else goes.
    """
    options = {"phrases": False} | options
    key = options.get("id_column", "doc_id")
    leaked = contained_items(docs, items, **options).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs[key] == leaked["_leaked"], "left_anti")
