"""A Merkle manifest of a table: one root that any row's short proof leads back to.

Rows of a group are ranked, and the rank's base-16 digits are grouped away one
after the other, each time nesting the child nodes in their parent. Three digits
make a block of at most 4,096 rows, so no task holds a whole group. The blocks'
own hashes are rolled up in the same way, as are the groups' roots. At the end
every block unfolds into its rows' proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

#: Nodes hashed together into their parent, as bits of a rank.
RUN_BITS = 4
#: Levels of the tree that one block holds.
BLOCK_LEVELS = 3


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256."""
    return F.sha2(text, 256)


def row_digest(*columns: Column) -> Column:
    """Hash of a row's values, each with its length, so that no two rows read alike; null is a dash."""

    def value(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*map(value, columns)))


def proof_siblings(path: Column) -> Column:
    """All sibling hashes on the way from a row to the root, from left to right, level by level."""
    return F.flatten(F.transform(path, lambda step: F.filter(step["run"], lambda _, i: i != step["at"])))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a row's hash leads to by its proof; only the row that the manifest was built on gives its root."""

    def parent(node: Column, step: Column) -> Column:
        return digest(F.array_join(F.transform(step["run"], lambda h, i: F.when(i == step["at"], node).otherwise(h)), ""))

    return F.aggregate(path, leaf, parent)


def merkle_manifest(rows: DataFrame, group: str, key: str, leaf: str, *carried: str) -> DataFrame:
    """The proof of every row: key, leaf and carried columns, subroot, root, and path.

    Within a group, rows stand by key, nulls first; rows of equal key stand by
    leaf. While a tree has several nodes, every 16 consecutive ones are replaced
    by the hash of their hashes. What remains is the group's subroot; the subroots,
    ordered by group with null first, give the root in the same way.

    path lists the levels from the row up to the root. Each has run, the hashes
    that are hashed together there, and at, the place of the row's own one. A level
    that has a single node is the top of its tree and isn't listed. An empty table
    has no rows and no root. Other columns are left out.
    """
    names = [key, leaf, *carried]
    chosen = rows.select(F.col(group).alias("grp"), F.struct(*names).alias("row"))
    placed = _with_position(chosen, "grp", f"row.{key}", f"row.{leaf}")
    groups = stored(placed.groupBy("grp").agg(F.min("position").alias("first")), "groups")
    groups = _with_position(groups, "first").select(F.col("grp").alias("of"), "first", F.col("position").alias("tree"))
    nodes = placed.join(groups, F.col("grp").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("position") - F.col("first")).alias("rank"), F.col(f"row.{leaf}").alias("hash"), F.col("row").alias("inner")
    )
    blocks = stored(_blocks(nodes), "blocks")
    within = stored(_climb(blocks.select("tree", F.col("block").alias("rank"), "hash")), "subroots")
    subroots = within.where("rank = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.col("top").alias("hash"))
    above = stored(_climb(subroots), "roots").select(
        F.col("rank").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root")
    )
    paths = within.join(above, "tree").select(
        "tree", F.col("rank").alias("block"), F.concat("path", "last").alias("path"), F.col("top").alias("subroot"), "root"
    )
    return _unfold(blocks.join(paths, ["tree", "block"]), "subroot", "root").select("inner.*", "subroot", "root", "path")


def verify_copy(rows: DataFrame, group: str, key: str, columns: tuple[str, ...], copied: dict[str, str]) -> DataFrame:
    """Whether each row of a table's copy still leads to the table's root.

    columns are the values that count, in order; copied names the columns that hold the
    copy's values of some of them. The manifest is built on the table itself. Returns
    key, leaf, subroot, root, proof_sha256 (a digest of all sibling hashes), folded_root
    (where the copy's row leads) and verified.
    """
    own = row_digest(*(F.col(name) for name in columns))
    copy = row_digest(*(F.col(copied.get(name, name)) for name in columns))
    leaves = stored(rows.select(key, group, own.alias("leaf"), copy.alias("copy")), "leaves")
    found = merkle_manifest(leaves, group, key, "leaf", "copy")
    return found.select(
        key,
        "leaf",
        "subroot",
        "root",
        digest(F.array_join(proof_siblings(F.col("path")), "")).alias("proof_sha256"),
        folded_root(F.col("copy"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _with_position(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their 0-based place in the order, numbered by a distributed sort."""
    seats = stored(rows.orderBy(*order).withColumn("seat", F.monotonically_increasing_id()), "sorted")
    # A seat holds the number of its task above these bits, and the place within the task below.
    task = F.shiftright("seat", 33)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = seats.groupBy(task.alias("task")).agg(F.count("*").alias("n"))  # one row per task of the sort
    offsets = offsets.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.col("offset") + F.col("seat") - F.shiftleft("task", 33)
    return seats.join(F.broadcast(offsets), task == offsets["task"]).select(*rows.columns, place.alias("position"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per tree and block: its hash, and inner, the nested nodes it was made of.

    nodes has tree, rank, hash and inner.
    """
    digits = [f"digit_{k}" for k in range(BLOCK_LEVELS)]
    places = [F.shiftright("rank", RUN_BITS * k).bitwiseAND((1 << RUN_BITS) - 1).cast("int") for k in range(BLOCK_LEVELS)]
    rows = nodes.select(
        "tree",
        F.shiftright("rank", RUN_BITS * BLOCK_LEVELS).alias("block"),
        *(place.alias(name) for name, place in zip(digits, places, strict=True)),
        "hash",
        "inner",
    ).repartition("tree", "block")
    while digits:
        at, *digits = digits
        run = F.sort_array(F.collect_list(F.struct(F.col(at).alias("at"), "hash", "inner")))
        rows = rows.groupBy("tree", "block", *digits).agg(run.alias("inner"))
        hashes = F.transform("inner", lambda node: node["hash"])
        # A node that is alone although no other run precedes its own has the tree to itself.
        alone = (F.size("inner") == 1) & (sum((F.col(name) for name in digits), F.col("block")) == 0)
        top = F.when(alone, hashes[0]).otherwise(digest(F.array_join(hashes, "")))
        rows = rows.withColumn("hash", top)
    return rows


def _unfold(blocks: DataFrame, *kept: str) -> DataFrame:
    """The nodes of blocks: inner, the kept columns, and path extended from the block down to the node."""
    rows = blocks.select(*kept, "hash", "inner", "path")
    for _ in range(BLOCK_LEVELS):
        run = F.transform("inner", lambda node: node["hash"])
        nodes = rows.select(*kept, "hash", "path", run.alias("run"), F.explode("inner").alias("node"))
        step = F.array(F.struct(F.col("node.at").alias("at"), "run"))
        passed_on = F.col("hash") == F.col("run")[0]
        path = F.when(passed_on, F.col("path")).otherwise(F.concat(step, "path"))
        rows = nodes.select(*kept, "node.hash", "node.inner", path.alias("path"))
    return rows


def _climb(nodes: DataFrame) -> DataFrame:
    """tree, rank, top (the tree's last hash) and path to it, for nodes with tree, rank and hash."""
    blocks = stored(_blocks(nodes.withColumn("inner", F.struct("rank"))), "blocks")
    if blocks.where("block > 0").isEmpty():
        no_steps = F.array().cast("array<struct<at: int, run: array<string>>>")
        above = blocks.select("*", F.col("hash").alias("top"), no_steps.alias("path"))
    else:
        further = _climb(blocks.select("tree", F.col("block").alias("rank"), "hash"))
        above = blocks.join(further.withColumnRenamed("rank", "block"), ["tree", "block"])
    return _unfold(above, "tree", "top").select("tree", "inner.rank", "top", "path")
