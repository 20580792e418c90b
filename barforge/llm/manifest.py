"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for every single row.

Rows become leaves. Within each group (say a language) the leaves stand in order of their ids, and
runs of neighbours become parents until one node is left, the group's root. The roots of
all groups, in order of the group's name, become the dataset's root in the same way.

A parent's hash is that of its children's hashes in a row. While it is made, a copy of
the hash's inner state is kept before every child. To see what a changed row does to the root, the
fold takes that copy, adds the new hash and the siblings to the right, and goes on one level up; the
siblings to the left are already in the copy.

Wide subtrees are built in one task each, from hashes alone. Inner states can't leave a process, so a task that
folds further up restores them once for its whole subtree, from the siblings on the way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.session import materialize

#: Levels that one task builds at once. With two children a parent, its subtree has up to 4096 leaves.
LEVELS = 12
NODE = "tree string, block long, slot long, climb int, digest string"
#: The way from a node up to the root: for every level the siblings on both sides.
WAY = "tree string, at long, lefts array<string>, rights array<string>, subroot string, root string"


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row: of each value its size in bytes, a colon and the value as text, or a dash where it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place (``at``, from 0) within their ``tree`` and the tree's size (``size``).

    Rows are dealt by ranges of the whole order, so that a large tree spreads over many tasks. Rows that are equal
    in all of ``order`` are told apart by their storage place.
    """
    nodes = materialize(nodes.withColumn("row", F.monotonically_increasing_id()))
    # The upper bits of the second number are the task's, the lower ones count its rows in order.
    dealt = materialize(nodes.repartitionByRange("tree", *order, "row").sortWithinPartitions("tree", *order, "row").withColumn("row", F.monotonically_increasing_id()))
    task = F.shiftright("row", 33)
    parts = dealt.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("task")) - F.col("n")
    parts = materialize(parts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")))
    return dealt.withColumn("task", task).join(parts, ["tree", "task"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def placed(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` (tree, at, size) with their subtree (``block``), their place in it (``slot``) and the levels that it has (``climb``)."""
    width = arity**LEVELS
    heights = F.aggregate(F.array(*[F.lit(arity**i) for i in range(LEVELS)]), F.lit(0), lambda n, w: n + F.when(F.col("size") > w, 1).otherwise(0))
    return nodes.withColumns({"block": F.floor(F.col("at") / width), "slot": F.col("at") % width, "climb": heights})


class Subtree:
    """The nodes above a row of hashes, with the inner states from which a changed child's parent is made."""

    def __init__(self, digests: list[bytes], climb: int, arity: int):
        self.arity, self.levels = arity, [digests]
        #: By level and child: the state before the child.
        self.states: list[list] = []
        for _ in range(climb):
            children, parents, states = self.levels[-1], [], []
            for i in range(0, len(children), arity):
                state = hashlib.sha256()
                for child in children[i : i + arity]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(parents)
            self.states.append(states)
        self.root = self.levels[-1][0]

    def siblings(self, leaf: int) -> Iterator[tuple[bytes, bytes]]:
        """From the leaf up: the hashes to the left and to the right among its parent's children."""
        for nodes in self.levels[:-1]:
            first = leaf - leaf % self.arity
            yield b"".join(nodes[first:leaf]), b"".join(nodes[leaf + 1 : first + self.arity])
            leaf //= self.arity

    def fold(self, leaf: int, digest: bytes) -> bytes:
        """The root with another hash in the leaf's place."""
        for nodes, states in zip(self.levels, self.states, strict=False):
            digest = resumed(states[leaf], digest, b"".join(nodes[leaf + 1 : leaf - leaf % self.arity + self.arity]))
            leaf //= self.arity
        return digest


def resumed(state, digest: bytes, right: bytes) -> bytes:
    """A parent's hash from the state before one child, that child's hash and what follows."""
    state = state.copy()
    state.update(digest)
    state.update(right)
    return state.hexdigest().encode()


def subtree_of(rows: pa.Table, arity: int) -> tuple[pa.Table, Subtree]:
    rows = rows.sort_by("slot")
    return rows, Subtree([d.encode() for d in rows["digest"].to_pylist()], rows["climb"][0].as_py(), arity)


def roots_of(nodes: DataFrame, arity: int) -> DataFrame:
    """The root of every subtree: tree, at, size (of what is left of the tree), digest."""

    def top(rows: pa.Table) -> pa.Table:
        _, subtree = subtree_of(rows, arity)
        return pa.table({"tree": rows["tree"][:1], "at": rows["block"][:1], "digest": [subtree.root.decode()]})

    found = materialize(nodes.select(*[c.split()[0] for c in NODE.split(", ")]).groupBy("tree", "block").applyInArrow(top, "tree string, at long, digest string"))
    return found.join(found.groupBy("tree").agg(F.count("*").alias("size")), "tree")


def ways_down(nodes: DataFrame, ways: DataFrame, arity: int) -> DataFrame:
    """The way up of every node, from those of its subtree's root."""

    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, subtree = subtree_of(rows, arity)
        way = above.to_pylist()[0]
        sides = [list(subtree.siblings(i)) for i in range(len(rows))]
        return pa.table({
            "tree": rows["tree"], "at": rows["at"],
            "lefts": pa.array([[left.decode() for left, _ in s] + way["lefts"] for s in sides], pa.list_(pa.string())),
            "rights": pa.array([[right.decode() for _, right in s] + way["rights"] for s in sides], pa.list_(pa.string())),
            "subroot": pa.array([way["subroot"]] * len(rows), pa.string()), "root": pa.array([way["root"]] * len(rows), pa.string()),
        })

    below = nodes.select("at", *[c.split()[0] for c in NODE.split(", ")])
    return materialize(below.groupBy("tree", "block").cogroup(ways.groupBy("tree", "at")).applyInArrow(extend, WAY))


def layers(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The numbered ``nodes`` and the roots of their subtrees, those of these roots and so on; and the last ones, one for each tree."""
    out = [placed(nodes, arity)]
    top = roots_of(out[0], arity)
    while (top.agg(F.max("size")).first()[0] or 0) > 1:
        out.append(materialize(placed(top, arity)))
        top = roots_of(out[-1], arity)
    return out, top


def prove(leaves: DataFrame, arity: int = 2) -> DataFrame:
    """Proofs for ``leaves`` (id, tree, digest, candidate): id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``tree`` names the leaf's group, null groups come first; leaves stand in order of ``id``, equal ones in order of their
    hashes. ``proof_sha256`` is the hash of all siblings from the leaf to the root. ``folded_root`` is the root with ``candidate`` (the
    leaf itself where that is null) in the leaf's place, and ``verified`` says whether the root stays the same.
    """
    # A mark before the name keeps null apart from an empty name and before it.
    named = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit(""))
    leaves = materialize(numbered(leaves.withColumn("tree", named), ["id", "digest"]))
    within, subroots = layers(leaves, arity)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = materialize(numbered(groups, ["name"]))
    above, root = layers(groups, arity)

    none = F.array().cast("array<string>")
    ways = root.select("tree", "at", none.alias("lefts"), none.alias("rights"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for layer in reversed(above):
        ways = ways_down(layer, ways, arity)
    ways = ways.join(groups.select("at", "name", "digest"), "at").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "lefts", "rights", F.col("digest").alias("subroot"), "root")
    for layer in reversed(within[1:]):
        ways = ways_down(layer, ways, arity)

    def proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, subtree = subtree_of(rows, arity)
        way = above.to_pylist()[0]
        lefts, rights = ([x.encode() for x in way[side]] for side in ("lefts", "rights"))
        states = [hashlib.sha256(left) for left in lefts]
        upper = b"".join(left + right for left, right in zip(lefts, rights, strict=True))
        proof, folded = [], []
        for i, (leaf, new) in enumerate(zip(rows["digest"].to_pylist(), rows["candidate"].to_pylist(), strict=True)):
            own = b"".join(left + right for left, right in subtree.siblings(i))
            proof.append(hashlib.sha256(own + upper).hexdigest())
            digest = subtree.fold(i, (new or leaf).encode())
            for state, right in zip(states, rights, strict=True):
                digest = resumed(state, digest, right)
            folded.append(digest.decode())
        every = [pa.array([way[c]] * len(rows), pa.string()) for c in ("subroot", "root")]
        return pa.table([rows["id"], rows["digest"], *every, pa.array(proof, pa.string()), pa.array(folded, pa.string())], ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    kind = leaves.schema["id"].dataType.simpleString()
    schema = f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = within[0].drop("at", "size").groupBy("tree", "block").cogroup(ways.groupBy("tree", "at")).applyInArrow(proofs, schema)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
