"""Merkle manifests against a tree built row by row."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm.merkle import folded_root, merkle_manifest, proof_siblings, verify_copy


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and every node's siblings on the way to it."""
    siblings: list[list[str]] = [[] for _ in nodes]
    width, level = 1, nodes
    while len(level) > 1:
        for k, found in enumerate(siblings):
            at = k // width
            found += [h for i, h in enumerate(level[at - at % 16 : at - at % 16 + 16]) if i != at % 16]
        level, width = [sha(*level[k : k + 16]) for k in range(0, len(level), 16)], width * 16
    return level[0], siblings


# A lone row, full and broken runs, and groups of one and of several blocks.
@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 16, "": 17, "B": 1}, {"a": 4096, "b": 257}, {"ä": 4097, "z": 9000, None: 2}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(k, name, sha(str(k))) for k, name in enumerate(n for n, size in sizes.items() for _ in range(size))]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("tree", F.lit("clash"))
    got = merkle_manifest(table.repartition(5), "source", "doc_id", "leaf").select(
        "doc_id", "subroot", "root", proof_siblings(F.col("path")), folded_root(F.col("leaf"), F.col("path"))
    )
    groups = defaultdict(list)
    for _, name, leaf in rows:
        groups[name].append(leaf)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subtrees = {name: tree(groups[name]) for name in names}
    root, above = tree([subtrees[name][0] for name in names])
    want = {}
    for name, last in zip(names, above, strict=True):
        ids = [k for k, of, _ in rows if of == name]
        want |= {k: (subtrees[name][0], root, own + last, root) for k, own in zip(ids, subtrees[name][1], strict=True)}
    assert {row[0]: tuple(row[1:]) for row in got.collect()} == want


def test_copies_are_verified_row_by_row(spark):
    rows = [(1, "a", "x", "x"), (2, "a", None, None), (3, "a", None, ""), (4, None, "y", "z"), (None, None, "", ""), (5, "b", "1:q", "1:q")]
    table = spark.createDataFrame(rows, "id long, source string, text string, copy string")
    got = verify_copy(table, "source", "id", ("id", "source", "text"), {"text": "copy"}).collect()
    assert {row.id: row.verified for row in got} == {1: True, 2: True, 3: False, 4: False, None: True, 5: True}
    assert {row.leaf for row in got if row.id == 2} == {sha("1:2", "1:a", "-")}


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(7, "a", "t")] * 20 + [(7, "a", "u")], "id long, source string, text string")
    got = verify_copy(table, "source", "id", ("id", "text"), {}).collect()
    assert len(got) == 21 and all(row.verified for row in got)
    assert verify_copy(table.where("id < 0"), "source", "id", ("id", "text"), {}).count() == 0
