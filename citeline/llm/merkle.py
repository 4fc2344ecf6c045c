"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves, in order, of one tree per group; the groups' roots are the
leaves of a last tree.  A tree is built in aligned blocks of ``BLOCK`` nodes.
A block keeps each of its levels as one string of concatenated hex digests, so
parents and siblings are substrings at fixed offsets.  The roots of a tree's
blocks are dealt into blocks again until one is left, which takes a logarithmic
number of rounds; no task ever holds more than one block of a tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeline.llm.common import scratch, stored
from citeline.operators.sorting import with_position

STEPS = 8
BLOCK = 2 ** STEPS
HEX = 64  # characters of a SHA-256 digest


def row_digest(*fields: Column) -> Column:
    """SHA-256 over the fields of a row, as hex text.

    A field enters as the byte length of its UTF-8 text, ``:`` and the text,
    or as ``-`` if it is null, so no two different rows look alike.
    """
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_path(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to when its siblings in ``path`` are put around it."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _node(level: Column, first: Column, count: Column) -> Column:
    """``count`` digests of a level's string from the node number ``first`` on."""
    return F.substring(level, (first * HEX + 1).cast("int"), (count * HEX).cast("int"))


def _levels(leaves: Column, steps: Column) -> Column:
    """A block's levels from its leaves up, ``steps`` of them above the leaves."""
    def above(levels: Column) -> Column:
        below = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.floor((F.length(below) - 1) / (2 * HEX)))
        parents = F.transform(runs, lambda i: F.sha2(_node(below, i * 2, F.lit(2)), 256))
        return F.concat(levels, F.array(F.array_join(parents, "")))

    turns = F.slice(F.array(*[F.lit(i) for i in range(STEPS)]), F.lit(1), steps)
    return F.aggregate(turns, F.array(leaves), lambda levels, _: above(levels))


def _siblings(levels: Column, at: Column) -> Column:
    """What stands around a leaf of a block and around its parents in their pairs."""
    def pair(level: Column, step: Column) -> Column:
        node = F.call_function("shiftright", at, step)
        odd = node % 2
        return F.struct(_node(level, node - odd, odd).alias("before"), _node(level, node + 1, 1 - odd).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), pair)


def _climb(nodes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Build many trees at once: (tree, root), and every node's (tree, at, row, digest, root, path).

    ``nodes`` has tree, at (position from 0), size (nodes in the tree), digest
    and row (any value, returned as it is).
    """
    heights = []
    while not heights or not nodes.isEmpty():
        members = F.array_sort(F.collect_list(F.struct("at", "digest", "row")))
        steps = F.size(F.filter(F.array(*[F.lit(2 ** i) for i in range(STEPS)]), lambda power: power < F.col("size")))
        blocks = (nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("members"))
                  .withColumn("levels", _levels(F.array_join("members.digest", ""), steps))
                  .select("tree", "size", "block", F.col("members.row").alias("rows"), "levels"))
        heights.append(stored(blocks, f"{folder}/height-{len(heights)}"))
        nodes = heights[-1].where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"),
            F.element_at("levels", -1).alias("digest"), F.lit(None).cast("int").alias("row"))
    top = F.element_at("levels", -1)
    roots = [blocks.where(F.col("size") <= BLOCK).select("tree", top.alias("root")) for blocks in heights]
    found = None
    for blocks in reversed(heights):
        if found is None:
            blocks = blocks.withColumns({"root": top, "path": F.array().cast("array<struct<before:string,after:string>>")})
        else:
            higher = found.select("tree", F.col("at").alias("block"), F.col("root").alias("above"), F.col("path"))
            blocks = blocks.join(higher, ["tree", "block"], "left").withColumns({
                "root": F.coalesce("above", top), "path": F.coalesce("path", F.array())})
        leaf = lambda row, i: F.struct(
            (F.col("block") * BLOCK + i).alias("at"), row.alias("row"), _node(F.col("levels")[0], i, F.lit(1)).alias("digest"),
            F.concat(_siblings(F.col("levels"), i), F.col("path")).alias("path"))
        found = (blocks.select("tree", "root", F.explode(F.transform("rows", leaf)).alias("leaf"))
                 .select("tree", "root", "leaf.*"))
    return reduce(DataFrame.unionByName, roots), found


def build_manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that hold their own digest in ``leaf``.

    Each group's rows are paired in ascending order; a node without a partner
    is hashed alone, and a single leaf is its group's root as it stands.  The
    groups' roots (``subroot``), in code-point order of the group with null
    first, are paired in the same way up to ``root``.  ``path`` lists for every
    step from the leaf to ``root`` the digests before and after the node in its
    pair, so ``fold_path`` of the leaf gives ``root``.

    All other columns are returned unchanged; earlier ones called subroot, root
    or path are replaced.  A null order value comes first; rows equal in it are
    ordered by digest, so repeated rows are repeated leaves.  Without rows there
    is no root.
    """
    folder = scratch(rows.sparkSession, "merkle")
    keyed = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
                        F.struct("*").alias("row"))
    placed = with_position(keyed, [F.col("group"), F.col("order"), F.col("digest")], "place")
    sizes = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    groups = stored(with_position(sizes, [F.col("group")], "tree").withColumnRenamed("group", "name"), f"{folder}/groups")
    leaves = placed.join(groups, placed["group"].eqNullSafe(groups["name"])).select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "size", "digest", "row")
    subroots, climbed = _climb(leaves, f"{folder}/group-trees")
    _, top = _climb(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(groups.count()).alias("size"),
                                    F.col("root").alias("digest"), F.col("tree").alias("row")), f"{folder}/top-tree")
    joined = (climbed.withColumnRenamed("root", "subroot")
              .join(top.select(F.col("row").alias("tree"), "root", F.col("path").alias("rest")), "tree"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return joined.select(*kept, "subroot", "root", F.concat("path", "rest").alias("path"))


def siblings_digest(path: Column) -> Column:
    """SHA-256 over a path's siblings from the leaf up: a short name for the proof."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def check_rows(manifest: DataFrame, received: str) -> DataFrame:
    """Fold the digests that rows have now, in column ``received``, up their paths.

    Adds ``folded_root`` and ``verified``, whether it equals ``root``.  A row
    whose digest is null is not verified.
    """
    folded = manifest.withColumn("folded_root", fold_path(F.col(received), F.col("path")))
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
