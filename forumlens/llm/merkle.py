"""A Merkle tree over a dataset: one root digest for all records, and for each record a witness that it belongs there.

Leaves are appended from left to right. Eight neighbours form a run, and a run's digests together give the digest of
their parent. While a run is open its nodes hold partial witnesses; when it closes, each node's leaves learn that
node's siblings. Spark does this for aligned blocks of 4,096 leaves at a time. The blocks' own digests are then
appended in the same way, one level of blocks after the other, and what a block learns extends the witnesses of all
its leaves. Every dataset part (such as a language) has its own tree; the trees' roots are the leaves of a last one.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.numbering import number_stored_rows
from forumlens.session import stored

RUN = 8
WITNESS = "array<struct<before: string, after: string>>"
STEP = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


class OpenTree:
    """A tree of ``levels`` levels that nodes are appended to; the witnesses given with them grow as their siblings arrive."""

    def __init__(self, levels: int):
        self.levels = levels
        self.runs: list[list[tuple[str, list[list]]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, witnesses: list[list], level: int = 0) -> None:
        """Add a node with the witnesses of the leaves below it."""
        run = self.runs[level]
        run.append((digest, witnesses))
        if len(run) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for i, (_, witnesses) in enumerate(run):
            step = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1:])}
            for witness in witnesses:
                witness.append(step)
        self.append(sha256("".join(digests).encode()).hexdigest(), [w for _, below in run for w in below], level + 1)

    def finish(self, whole: bool) -> str:
        """Close what is open and return the block's digest; a ``whole`` tree ends where one node is left."""
        for level in range(self.levels):
            if whole and len(self.runs[level]) == 1 and not any(self.runs[level + 1:]):
                return self.runs[level][0][0]
            if self.runs[level]:
                self._close(level)
        return self.runs[self.levels][0][0]


def _append_block(nodes: pa.Table, levels: int) -> tuple[pa.Table, str, list[list]]:
    """Append a block's nodes in order; returns them in that order, with the block's digest and their witnesses."""
    nodes = nodes.sort_by("position")
    tree, witnesses = OpenTree(levels), [[] for _ in range(len(nodes))]
    for digest, witness in zip(nodes["digest"].to_pylist(), witnesses):
        tree.append(digest, [witness])
    first = nodes["position"][0].as_py()
    return nodes, tree.finish(whole=first == 0 and len(nodes) < RUN**levels), witnesses


def _block_digests(nodes: DataFrame, levels: int) -> DataFrame:
    """One node per block of ``nodes``: the next level's ``tree``, ``position`` and ``digest``."""
    def run(block: pa.Table) -> pa.Table:
        ordered, digest, _ = _append_block(block, levels)
        return pa.table({"tree": ordered["tree"][:1], "position": [ordered["position"][0].as_py() // RUN**levels], "digest": [digest]})

    return nodes.select("tree", "position", "digest").groupBy("tree", _block(levels)).applyInArrow(run, "tree string, position long, digest string")


def _block(levels: int) -> Column:
    return F.floor(F.col("position") / F.lit(RUN**levels)).cast("long").alias("block")


def _witnessed(nodes: DataFrame, levels: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with ``witness``, ``subroot`` and ``root``; ``above`` gives these for the trees' own roots."""
    blocks = stored(_block_digests(nodes, levels), "merkle-blocks")
    parents = above(blocks) if blocks.where("position > 0").isEmpty() else _witnessed(blocks, levels, above)

    def extend(block: pa.Table, parent: pa.Table) -> pa.Table:
        ordered, _, witnesses = _append_block(block, levels)
        known = parent.to_pylist()[0]
        for witness in witnesses:
            witness.extend(known["witness"])
        repeated = {name: pa.array([known[name]] * len(ordered), pa.string()) for name in ("subroot", "root")}
        return pa.table({**{name: ordered[name] for name in ordered.column_names}, "witness": pa.array(witnesses, STEP), **repeated})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", witness {WITNESS}, subroot string, root string"
    parents = parents.select("tree", "position", "witness", "subroot", "root")
    return (nodes.groupBy("tree", _block(levels)).cogroup(parents.groupBy("tree", F.col("position").alias("block")))
            .applyInArrow(extend, schema))


def _in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """Store the nodes sorted by ``tree`` and ``order``, and give each its ``position`` in its tree.

    Equal nodes are told apart by ``copy``, so that very many of them do not meet in one task.
    """
    order = ("tree", *order, "copy")
    ordered = stored(nodes.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order), "merkle-nodes")
    return number_stored_rows(ordered, "tree", "position", nodes.columns)


def witnesses(leaves: DataFrame, part: str, order: str, levels: int = 4) -> DataFrame:
    """Build the tree over ``leaves`` and add each leaf's ``witness``, the ``subroot`` of its part and the ``root`` of all.

    ``leaves`` has a column ``digest`` (lower-case hex), which must not be null. Within each value of ``part`` (null is
    one, and the first) they follow each other by ``order`` (nulls first), equal ones by digest. Other columns are
    carried along, except for the names of this result. An empty table gives an empty result. A task builds ``levels``
    levels at a time, over blocks of 8**levels nodes; the result does not depend on it.
    """
    # Text that keeps the order of the parts and has no null.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    kept = [c for c in leaves.columns if c not in ("tree", "copy", "position", "witness", "subroot", "root")]
    nodes = _in_order(stored(leaves.select(*kept, tree.alias("tree")), "merkle-leaves"), order, "digest")

    def top(roots: DataFrame) -> DataFrame:
        return roots.withColumns({"witness": F.array().cast(WITNESS), "subroot": F.lit(None).cast("string"), "root": F.col("digest")})

    def between(subroots: DataFrame) -> DataFrame:
        forest = _in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest"), "part")
        return _witnessed(forest, levels, top).select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("position"), "witness",
                                              F.col("digest").alias("subroot"), "root")

    return _witnessed(nodes, levels, between).select(*kept, "witness", "subroot", "root")


def fold(digest: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness; it equals the tree's only for an unchanged leaf."""
    return F.aggregate(witness, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def record_digest(*fields: Column) -> Column:
    """The digest of a record's fields, each written with its length, so that no two different records read the same."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)
