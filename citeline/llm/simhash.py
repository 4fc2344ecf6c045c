"""SimHash near-duplicates: fingerprints joined through vantage-point trees.

Fingerprints within ``max_distance`` bits are linked, and every document gets
the smallest document id its links reach.  The fingerprints are partitioned by
Hamming distance from vantage points.  A point whose distance lies within the
search radius of a cut belongs, by the triangle inequality, to both sides, so
any two points that close always meet in some shard and are compared there.

On all 64 bits at once nearly every point lies that close to every cut.  The
bits are therefore split into bands: of two fingerprints that differ in at
most ``d`` bits, some band differs in at most ``d // bands``.  One tree per
band, searched with that small radius, prunes well; the comparison inside a
shard is always on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeline.llm.common import scratch, stored
from citeline.llm.components import connected_components
from citeline.session import ship_package

SAMPLE_ROWS = 50_000  # fingerprints from which the trees' cuts are chosen
SHARD_ROWS = 1_000    # aimed number of fingerprints compared with each other
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, shingle: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``shingle`` words (of all words, if fewer)."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: ASCII rules only
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    n, digest = max(1, len(words) - shingle + 1), xxhash.xxh64_intdigest
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    spans = zip((ends - sizes)[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    return np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, n)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint per array: the bits set in over half of its hashes.

    Each byte of a masked hash is a counter of its own, so eight bits are
    counted per addition; runs of at most 255 rows keep counters from
    running over.
    """
    out = np.zeros(len(hashes), np.uint64)
    full = [i for i, h in enumerate(hashes) if len(h)]
    if not full:
        return out
    sizes = np.array([len(hashes[i]) for i in full])
    runs = -(-sizes // 255)
    first_run = np.concatenate([[0], np.cumsum(runs)[:-1]])
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    cuts = np.repeat(np.concatenate([[0], np.cumsum(sizes)[:-1]]), runs) + 255 * within
    rows = np.concatenate([hashes[i] for i in full])
    bits = np.zeros((len(full), 8, 8), np.uint8)
    for j in range(8):
        lanes = np.add.reduceat((rows >> np.uint64(j)) & LANES, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run)
        bits[:, :, j] = 2 * counts > sizes[:, None]
    out[full] = np.packbits(bits.reshape(len(full), 64), axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def _fingerprint_batches(shingle: int):
    def run(batches):
        for batch in batches:
            done, waiting, rows = [], [], 0
            for text in batch.column("text"):
                waiting.append(shingle_hashes(text.as_py(), shingle))
                rows += len(waiting[-1])
                if rows > 500_000:
                    done.append(majority_bits(waiting))
                    waiting, rows = [], 0
            done.append(majority_bits(waiting))
            prints = np.concatenate(done).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints)],
                ["doc_id", "text_hash", "print"])
    return run


class VantageTree:
    """Binary vantage-point tree over some bits of 64-bit fingerprints.

    ``nodes`` holds (vantage point, cut, inner child, outer child); a child
    below zero is a leaf.  Built from ``points``, a sample standing for
    ``total`` fingerprints.
    """

    def __init__(self, points: np.ndarray, total: int, mask: int, radius: int, shard_rows: int):
        self.mask, self.radius = np.uint64(mask), radius
        self.nodes: list[tuple] = []
        self.leaves = 0
        self._rng = np.random.default_rng(7)
        self._enough = max(16, shard_rows * len(points) / max(total, 1))
        self.root = self._grow(points & self.mask)

    def _grow(self, points: np.ndarray) -> int:
        best = None
        if len(points) > self._enough:
            for vantage in self._rng.choice(points, 6):
                away = np.bitwise_count(points ^ vantage).astype(np.int64)
                middle = int(np.median(away))
                for cut in (middle - 1, middle):
                    inner, outer = (away <= cut).sum(), (away > cut - self.radius).sum()
                    if best is None or max(inner, outer) < best[0]:
                        best = max(inner, outer), vantage, cut, away
        if best is None or best[0] > 0.9 * len(points):
            self.leaves += 1
            return -self.leaves
        _, vantage, cut, away = best
        at = len(self.nodes)
        self.nodes.append(())
        self.nodes[at] = (vantage, cut, self._grow(points[away <= cut]),
                          self._grow(points[away > cut - self.radius]))
        return at

    def route(self, prints: np.ndarray):
        """Yield (leaf number, positions in ``prints``) of every leaf that has some."""
        values, todo = prints & self.mask, [(self.root, np.arange(len(prints)))]
        while todo:
            at, rows = todo.pop()
            if not len(rows):
                continue
            if at < 0:
                yield -at - 1, rows
                continue
            vantage, cut, inner, outer = self.nodes[at]
            away = np.bitwise_count(values[rows] ^ vantage).astype(np.int64)
            todo += [(inner, rows[away <= cut]), (outer, rows[away > cut - self.radius])]


def band_masks(max_distance: int) -> list[int]:
    """Bit masks of the bands, each searched with radius ``max_distance // bands``."""
    edges = np.linspace(0, 64, max_distance // 2 + 2).astype(int).tolist()
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def star_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``max_distance`` connect: one star per group.

    A fingerprint leaves the set once it is reached, so a dense group of
    near copies costs few comparisons and yields one link per member.
    """
    rows = max(1, 4_000_000 // max(1, len(prints)))
    near = [(np.bitwise_count(prints[i:i + rows, None] ^ prints) <= max_distance).sum(1) > 1
            for i in range(0, len(prints), rows)]
    left, links = prints[np.concatenate(near)] if near else prints, []
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            close = np.bitwise_count(left ^ reached.pop()) <= max_distance
            if close.any():
                found, left = left[close], left[~close]
                reached.extend(found)
                links += [(root, x) for x in found]
    return links


def _link_shards(masks: list[int], max_distance: int):
    radius = max_distance // len(masks)

    def run(key, shard: pd.DataFrame) -> pd.DataFrame:
        prints = shard["print"].to_numpy().view(np.uint64)
        parts = [np.arange(len(prints))]
        if len(prints) > 8 * SHARD_ROWS:  # the sample saw this region too coarsely
            tree = VantageTree(prints, len(prints), masks[key[0]], radius, SHARD_ROWS)
            parts = [rows for _, rows in tree.route(prints)]
        links = [x for rows in parts for x in star_links(prints[rows], max_distance)]
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``, long).

    Their connected components are those of all pairs within
    ``max_distance`` bits.
    """
    total = prints.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    pick = F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = np.array([r[0] for r in prints.where(pick).collect()], np.int64).view(np.uint64)
    masks = band_masks(max_distance)
    trees = [VantageTree(sample, total, m, max_distance // len(masks), SHARD_ROWS) for m in masks]

    def deal(batches):
        for batch in batches:
            values = batch.column("print").to_numpy(zero_copy_only=False)
            parts = [(band, leaf, rows) for band, tree in enumerate(trees)
                     for leaf, rows in tree.route(values.view(np.uint64))]
            if parts:
                sizes = [len(rows) for _, _, rows in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array([p[i] for p in parts], np.int32), sizes)) for i in (0, 1)]
                    + [pa.array(values[np.concatenate([rows for _, _, rows in parts])])],
                    ["band", "shard", "print"])

    dealt = prints.select("print").mapInArrow(deal, "band int, shard int, print long")
    return dealt.groupBy("band", "shard").applyInPandas(_link_shards(masks, max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, fingerprint (16 hex digits), component_id (smallest
    doc_id of the group), text_hash (XXH64 of the text) and kept: true for the
    row with the smallest (doc_id, text_hash) of its group.  Rows equal in
    both are all marked, so drop exact copies first.  Null and empty texts
    have fingerprint zero and are linked like any other; a null doc_id counts
    as larger than all others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch(spark, "simhash")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    marked = stored(texts.mapInArrow(_fingerprint_batches(shingle), "doc_id long, text_hash long, print long"),
                    f"{folder}/prints")
    # Null doc_ids sort last here: (is null, id, hash).
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    firsts = stored(marked.groupBy("print").agg(F.min(order).alias("first")), f"{folder}/distinct")
    links = fingerprint_links(firsts, max_distance)
    roots = connected_components(links, f"{folder}/components")
    named = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("first"))
    groups = named.select("print", "root").join(least, "root").select("print", "first")
    return marked.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), "text_hash",
        (order == F.col("first")).alias("kept"))
