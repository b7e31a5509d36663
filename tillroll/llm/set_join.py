"""Documents whose sets of word shingles overlap, linked by exact Jaccard similarity.

Documents that can be similar at all are first brought together. A set is cut
into classes by its shingles' hashes, with more classes than two similar sets
can differ in shingles, so that at least one class is equal in both. Sharing a
class is necessary, not sufficient: inside each gathered group an exact join
decides. It skips the parts of its index lists whose positions and sizes rule a
link out, and takes over the answers of a similar set that it already knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.dealing import deal_groups
from tillroll.llm.tables import stored
from tillroll.llm.words import mix, shingle_hashes, slices
from tillroll.operators.sizing import dealt_evenly

_U = np.uint64
#: Classes used of a larger set, from one division or several: two similar sets differ in all of them
#: with a chance below 1 in 10**7, even where they are only just similar.
MOST_CLASSES = 96
#: Shingles that a class of a larger set must hold. A common phrase fills smaller ones alone, and would bring
#: together ever more documents that share nothing else.
TELLING = 4
#: Up to so many classes, all count, and one that is empty in both sets is replaced by another division.
FEW_CLASSES = 8
#: Lower bounds of the ranges of set sizes that share a number of classes.
_LEVELS = [1]
while _LEVELS[-1] < 1 << 40:
    _LEVELS.append(max(_LEVELS[-1] + 1, int(_LEVELS[-1] * 1.4)))
LEVELS = np.array(_LEVELS)
#: Shingles that one task compares with each other.
GROUP_SHINGLES = 2_000_000
#: Keys of classes that one task matches.
TASK_KEYS = 1_000_000


def distinct_shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    runs, bounds = shingle_hashes(texts, size)
    return [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def class_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, key) for every class of every set; similar sets share a key."""
    sizes = np.array([len(s) for s in sets], np.int64)
    lowest = np.searchsorted(LEVELS, sizes, side="right") - 1
    highest = np.searchsorted(LEVELS, sizes * 100 // percent, side="right") - 1
    owners, keys = [], []
    for step in range(int((highest - lowest).max(initial=0)) + 1):
        now = np.flatnonzero((sizes > 0) & (lowest + step <= highest))
        salt = 0
        while len(now):
            level = lowest[now] + step
            classes = (100 - percent) * 2 * (LEVELS[level + 1] - 1) // (100 + percent) + 1
            few = classes <= FEW_CLASSES
            owner = np.repeat(np.arange(len(now)), sizes[now])
            mixed = mix(np.concatenate([sets[i] for i in now]) + _U(0x9E3779B97F4A7C15 * (2 * salt + 1) % 2**64))
            place = ((mixed >> _U(20)) % classes[owner].astype(_U)).astype(np.int64)
            used = place < MOST_CLASSES
            slot = owner[used] * MOST_CLASSES + place[used]
            order = np.argsort(slot, kind="stable")
            slot = slot[order]
            heads = np.flatnonzero(np.diff(slot, prepend=-1))
            if len(heads):
                content = np.add.reduceat(mix(mixed[used][order] ^ _U(0xA5A5A5A5)), heads)
                at, number = slot[heads] // MOST_CLASSES, slot[heads] % MOST_CLASSES
                name = (level[at] * MOST_CLASSES + number).astype(_U) * _U(2 * salt + 1)
                told = few[at] | (np.diff(heads, append=len(slot)) >= TELLING)
                owners.append(now[at][told])
                keys.append(mix(content + mix(name))[told])
                filled = np.bincount(at, minlength=len(now))
            else:
                filled = np.zeros(len(now), np.int64)
            salt += 1
            now = now[np.where(few, filled < classes, salt * classes < MOST_CLASSES)]
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    return np.concatenate(owners), np.concatenate(keys)


def set_profiles(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, and the keys of its classes."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                part = batch.slice(first, last - first)
                sets = distinct_shingles(part.column(1), shingle)
                owner, keys = class_keys(sets, percent)
                order = np.argsort(owner, kind="stable")
                ends = np.cumsum(np.bincount(owner, minlength=len(sets)))
                digests = [[int(mix(s ^ _U(salt)).sum(dtype=_U).view(np.int64)) for s in sets] for salt in (0, 77)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(d, pa.int64()) for d in digests),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(keys[order].view(np.int64))
                        ),
                    ],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "keys"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>"
    )


def sets_that_meet(distinct: DataFrame, most: int = TASK_KEYS) -> DataFrame:
    """a and b for every set a (first, keys) that shares a key with others, of which b is the smallest.

    Nearly all keys stand in one set only, so they are dealt to tasks of about `most` keys before
    they are grouped; the join reads the same shuffled keys again.
    """
    # Without nulls, both readers of the keys have the same plan, and Spark shuffles them once.
    keyed = distinct.where("first is not null").select("first", F.explode("keys").alias("key")).where("key is not null")
    keyed = dealt_evenly(keyed, "key", most=most)
    shared = keyed.groupBy("key").agg(F.min("first").alias("head"), F.max("first").alias("last")).where("head <> last")
    return keyed.join(shared.hint("shuffle_hash"), "key").select(F.col("first").alias("a"), F.col("head").alias("b"))


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the first set it is linked with through links of the given similarity.

    Sets are visited by size. Each looks only at entries of its rarest tokens'
    lists that lie in a range of sizes which their position there allows. Once
    linked with a set, it shares all that one's answers, so only candidates
    outside them are compared.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    visit = np.argsort(sizes, kind="stable")
    sizes = sizes[visit]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(len(sets))
    if not starts[-1]:
        return root
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, seen = np.unique(np.concatenate([sets[i] for i in visit]), return_inverse=True, return_counts=True)
    rarity = np.empty(len(seen), np.int64)
    rarity[np.argsort(seen, kind="stable")] = np.arange(len(seen))
    order = np.argsort(owner * len(seen) + rarity[token])
    token = token[order]
    position = np.arange(len(token)) - starts[owner]
    prefix = sizes - -(-percent * sizes // 100) + 1
    listed = np.flatnonzero((position < prefix[owner]) & (seen[token] > 1))
    # One list for each token and position, holding sets by size.
    width = int(prefix.max()) + 1
    slot = token[listed] * width + position[listed]
    by_slot = np.argsort(slot, kind="stable")
    member, slot = owner[listed][by_slot], slot[by_slot]
    heads = np.flatnonzero(np.diff(slot, prepend=-1))
    tails = np.append(heads[1:], len(slot))
    of_token = slot[heads] // width
    at_position = slot[heads] % width
    member_size = sizes[member]
    first_list = np.searchsorted(of_token, np.arange(len(seen)))
    last_list = np.searchsorted(of_token, np.arange(len(seen)), side="right")
    mark = np.zeros(len(seen), bool)
    bounds = np.searchsorted(listed, starts)
    for x in range(len(sets)):
        n, found = int(sizes[x]), []
        for entry in listed[bounds[x] : bounds[x + 1]]:
            i, word = int(position[entry]), token[entry]
            most = min(n, (100 + percent) * (n - i) // percent - n)
            for k in range(first_list[word], last_list[word]):
                a, b, j = heads[k], tails[k], int(at_position[k])
                if member[a] >= x:
                    continue
                least = max(-(-percent * n // 100), -(-((100 + percent) * j + percent * n) // 100))
                if least > most or member_size[b - 1] < least or member_size[a] > most:
                    continue
                low = a + np.searchsorted(member_size[a:b], least)
                high = a + np.searchsorted(member_size[a:b], most, side="right")
                found.append(member[low : min(high, a + np.searchsorted(member[a:b], x))])
        if not found:
            continue
        candidates, shared = np.unique(np.concatenate(found), return_counts=True)
        if not len(candidates):
            continue
        mark[token[starts[x] : starts[x + 1]]] = True
        best = candidates[[np.argmax(shared)]]
        for some in (best, candidates):
            some = some[root[some] != root[x]]
            if not len(some):
                continue
            spans = sizes[some]
            ends = np.cumsum(spans)
            every = np.arange(ends[-1]) + np.repeat(starts[some] - (ends - spans), spans)
            common = np.add.reduceat(mark[token[every]].astype(np.int64), ends - spans)
            for y in some[(100 + percent) * common >= percent * (n + spans)]:
                if root[y] != root[x]:
                    kept, gone = sorted((root[x], root[y]))
                    root[root == gone] = kept
        mark[token[starts[x] : starts[x + 1]]] = False
    answer = np.empty(len(sets), np.int64)
    answer[visit] = visit[root]
    return answer


def link_similar(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_shingles: int = GROUP_SHINGLES,
) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of at least percent / 100.

    Returns doc_id, n_shingles and component_id, the smallest id reachable by
    links. Words are runs other than white space, A-Z lower-cased; a text of
    fewer words than a shingle is one shingle. A null or empty text has no
    shingles and stays alone. A repeated id is one document with several texts;
    a row with a null id links with nothing and has a null component_id. Other
    columns are left out.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    profiles = stored(set_profiles(rows, shingle, percent), "profiles")
    digest = ["n_shingles", "digest_a", "digest_b"]
    distinct = (
        profiles.where("doc_id is not null and n_shingles > 0")
        .groupBy(*digest)
        .agg(F.min("doc_id").alias("first"), F.any_value("keys").alias("keys"))
    )
    distinct = stored(distinct, "distinct-sets")
    near = connected_components(sets_that_meet(distinct))
    members = near.join(distinct.select(F.col("first").alias("node"), "n_shingles"), "node")
    members = stored(members.select(F.col("node").alias("doc_id"), "component", "n_shingles"), "candidates")

    def compare(table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        sets = [s for a, b in slices(texts) for s in distinct_shingles(texts.slice(a, b - a), shingle)]
        ids = table.column("doc_id").to_numpy()
        answer = similar_sets(sets, percent)
        linked = np.flatnonzero(answer != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[answer[linked]]})

    dealt = deal_groups(members, "component", "doc_id", "n_shingles", group_shingles).select("doc_id", "task")
    met = rows.join(dealt, "doc_id")
    links = met.groupBy("task").applyInArrow(compare, "a long, b long")
    copies = (
        profiles.where("n_shingles > 0")
        .join(distinct.select(*digest, "first"), digest)
        .select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    )
    found = connected_components(links.unionAll(copies))
    return profiles.join(found, profiles["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, that have the smallest doc_id of their linked group.

    Rows with a null doc_id are kept.
    """
    grouped = link_similar(docs, shingle, percent)
    later = grouped.where("component_id <> doc_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(later, docs["doc_id"] == later["_later"], "left_anti")
