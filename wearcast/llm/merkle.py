"""Digest trees over a dataset, with proofs that single documents belong to it.

The trees are worked through in the order of time: a node's label is the place
of the last leaf below it. Nodes send their digests to their parents through a
priority queue ordered by label, so a parent gets all its children's digests
when its time has come, and only a few digests wait at any moment. A second
sweep in reverse hands each node the siblings on its way to the root. Blocks of
consecutive leaves are independent; Spark's sort-based exchange carries digests
between blocks and the levels above them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.ordering import numbered
from wearcast.session import cut_lineage

#: Children of a node, and levels worked through at once: a block has FAN ** LEVELS leaves.
FAN, LEVELS = 8, 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each with its length in bytes before it and ``-`` for NULL.

    ``changed`` gives other columns for some of the fields.
    """
    values = [changed.get(name, F.col(f"`{name}`")).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def depth(total: int) -> int:
    """Levels above ``total`` leaves."""
    levels = 0
    while FAN ** levels < total:
        levels += 1
    return levels


def sweep(leaves: list[str], levels: int) -> Iterator[tuple[int, int, list[str], str]]:
    """The inner nodes above ``leaves`` in the order of their labels: level, number, children and digest.

    At most FAN digests of each level wait in the queue.
    """
    waiting: list[tuple[int, int, int, str]] = []

    def send(level: int, number: int, value: str) -> None:
        last = min((number // FAN + 1) * FAN ** (level + 1), len(leaves)) - 1
        heapq.heappush(waiting, (last, level + 1, number, value))

    for now, leaf in enumerate(leaves):
        if levels:
            send(0, now, leaf)
        while waiting and waiting[0][0] == now:
            _, level, number, value = heapq.heappop(waiting)
            children = [value]
            while waiting and waiting[0][:2] == (now, level):
                children.append(heapq.heappop(waiting)[3])
            value = digest("".join(children))
            yield level, number // FAN, children, value
            if level < levels:
                send(level, number // FAN, value)


def siblings(leaves: list[str], levels: int, above: list[dict]) -> list[list[dict]]:
    """For each leaf the siblings before and after it, and before and after each node on its way to the root.

    ``above`` has them for the top node of this block.
    """
    known = {(levels, 0): above}
    for level, number, children, _ in reversed(list(sweep(leaves, levels))):
        way = known.pop((level, number))
        for i in range(len(children)):
            step = {"before": "".join(children[:i]), "after": "".join(children[i + 1:])}
            known[level - 1, number * FAN + i] = [step, *way]
    return [known[0, i] for i in range(len(leaves))]


def fold(leaf: str, way: list[dict]) -> str:
    """The root that follows from a leaf and the siblings on its way."""
    for step in way:
        leaf = digest(step["before"] + leaf + step["after"])
    return leaf


def _in_block(table: pa.Table) -> tuple[pa.Table, list[str], int]:
    table = table.sort_by("position")
    return table, table.column("digest").to_pylist(), min(depth(table.column("total")[0].as_py()), LEVELS)


def _top(table: pa.Table) -> pa.Table:
    """The node above one block of nodes."""
    table, nodes, levels = _in_block(table)
    for *_, value in sweep(nodes, levels):
        nodes = [value]
    return pa.table({"tree": table.column("tree")[:1], "position": table.column("block")[:1], "digest": nodes[-1:],
                     "total": [-(-table.column("total")[0].as_py() // FAN ** LEVELS)]})


WAY = "way array<struct<before: string, after: string>>"


def _ways(table: pa.Table, above: pa.Table) -> pa.Table:
    """Hand the way of a block's top node down to the block's nodes."""
    table, nodes, levels = _in_block(table)
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    ways = pa.array(siblings(nodes, levels, above.column("way")[0].as_py()), kind)
    return pa.table({"tree": table.column("tree"), "position": table.column("position"), "way": ways})


def _proved(table: pa.Table, above: pa.Table) -> pa.Table:
    """Proof digests of a block's leaves, and the roots that follow from the claimed leaves."""
    table, nodes, levels = _in_block(table)
    ways = siblings(nodes, levels, above.column("way")[0].as_py())
    return pa.table({"tree": table.column("tree"), "doc_id": table.column("doc_id"), "leaf": table.column("digest"),
                     "proof_sha256": [digest("".join(s["before"] + s["after"] for s in way)) for way in ways],
                     "folded_root": [fold(leaf, way) for leaf, way in zip(table.column("claimed").to_pylist(), ways, strict=True)]})


def _passes(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, position, digest, total) and those left after each pass, down to one for each tree."""
    block = F.expr(f"position DIV {FAN ** LEVELS}")
    made = [nodes.withColumn("block", block)]
    left = nodes.agg(F.max("total")).first()[0] or 0
    while len(made) == 1 or left > 1:
        tops = made[-1].select("tree", "position", "digest", "total", "block").groupBy("tree", "block").applyInArrow(
            _top, "tree string, position long, digest string, total long")
        made.append(cut_lineage(tops, "nodes").withColumn("block", block))
        left = -(-left // FAN ** LEVELS)
    return made


def _handed_down(passes: list[DataFrame], ways: DataFrame) -> DataFrame:
    """Bring the ways of top nodes (tree, position, way) down through ``passes``, the lowest of which comes first."""
    for nodes in reversed(passes):
        ways = nodes.groupBy("tree", "block").cogroup(ways.groupBy("tree", "position")).applyInArrow(
            _ways, f"tree string, position long, {WAY}")
    return ways


def manifest(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """The place of every document in the dataset's digest tree.

    Documents (doc_id, source, lang, n_chars, text) of one ``lang`` form a
    tree, in the order of doc_id; the roots of these trees, in the order of
    ``lang`` with NULL first, form the top tree. Columns: doc_id, leaf, subroot
    (of its lang), root, proof_sha256 (digest of all siblings on the way to the
    root) and folded_root.

    ``claimed`` is a leaf digest to check, made with ``leaf_digest`` from a
    document as it was received; folded_root is the root that follows from it,
    so it equals root only for an unchanged document. By default every
    document's own leaf is folded.

    Any column can be NULL. Rows with one doc_id are ordered by their digests;
    an empty table gives an empty result. Other columns are not read.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = cut_lineage(docs.select(F.col("doc_id").cast("long"), tree.alias("tree"), leaf_digest().alias("digest"),
                                     (leaf_digest() if claimed is None else claimed).alias("claimed")), "leaves")
    low = _passes(cut_lineage(numbered(leaves, "tree", ["doc_id", "digest"]), "leaves"))
    subroots = low[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang_tree"), "digest")
    high = _passes(cut_lineage(numbered(subroots, "tree", ["lang_tree"]), "subroots"))

    root = high[-1].select("tree", "position", F.col("digest").alias("root"), F.array().cast(WAY.removeprefix("way ")).alias("way"))
    ways = _handed_down(high[:-1], root.drop("root")).join(high[0], ["tree", "position"]).select(
        F.col("lang_tree").alias("tree"), F.lit(0).cast("long").alias("position"), "way")
    roots = high[0].select("tree", F.col("lang_tree"), F.col("digest").alias("subroot")).join(root.select("tree", "root"), "tree").drop("tree")
    proved = low[0].groupBy("tree", "block").cogroup(_handed_down(low[1:-1], ways).groupBy("tree", "position")).applyInArrow(
        _proved, "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string")
    return proved.join(roots, F.col("tree") == F.col("lang_tree")).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root")
