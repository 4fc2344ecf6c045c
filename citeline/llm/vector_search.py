"""Exact top-k search by inner product with pairs of cover trees.

Candidates are placed in cells around pivots and large cells are split into
shards.  Every query first searches one shard of its most promising cell.  The
k-th score found there is a floor for the query: it then goes only to the shards of
cells that can hold better matches, and each candidate is sent out once per
block of queries that reach its shard, not once per block of all queries.

A task holds a shard and a block of queries.  It builds a cover tree over each
side and descends both at once.  For nodes with centres q and p and covering
radii r and s, no inner product below them exceeds

    q.p + r |p| + s |q| + r s

so a pair of nodes is dropped as soon as that bound lies under the worst k-th
score known so far among the queries below the query node.  Cells are ruled out by the
same bound with r = 0.  The best k of each task are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeline.llm.common import scratch, stored
from citeline.session import ship_package

SHARD_ROWS = 20_000   # candidates in a task, about
BLOCK_ROWS = 10_000   # queries in a task, about
MOST_CELLS = 1_024    # pivots held by every task; more rows mean more shards in a cell
LEAF = 64


def fixed_point(vector: Column, factor: int) -> Column:
    """floor(factor * x) of every component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * float(factor)))


class CoverTree:
    """Nested balls: a node's points lie within its radius of its centre, a point of its own.

    Children are found by farthest-first traversal with half the parent's
    radius as the separation, so siblings' centres are at least that far
    apart.  At most 16 children open at a time; the rest stays for deeper levels.
    """

    def __init__(self, points: np.ndarray):
        self.points, self.centre, self.radius, self.rows, self.children = points, [], [], [], []
        if len(points):
            self._grow(np.arange(len(points)), 0)

    def _grow(self, rows: np.ndarray, centre: int) -> int:
        away = self._away(rows, rows[centre])
        at = len(self.centre)
        self.centre.append(rows[centre])
        self.radius.append(float(away.max()))
        self.rows.append(rows)
        self.children.append([])
        if len(rows) > LEAF and self.radius[at] > 0:
            centres, nearest, owner = [centre], away, np.zeros(len(rows), int)
            while len(centres) < 16 and nearest.max() > self.radius[at] / 2:
                centres.append(int(nearest.argmax()))
                again = self._away(rows, rows[centres[-1]])
                closer = again < nearest
                owner[closer], nearest = len(centres) - 1, np.minimum(nearest, again)
            for k, c in enumerate(centres):
                mine = np.flatnonzero(owner == k)
                self.children[at].append(self._grow(rows[mine], int(np.searchsorted(mine, c))))
        return at

    def _away(self, rows: np.ndarray, row: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[row]) ** 2).sum(1))


def best_matches(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray,
                 k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per query the scores and row numbers of its k best points, itself left out.

    Higher scores first, then smaller ids.  Missing places have row number -1.
    Points that score below the query's ``floor`` may be left out.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    order = np.concatenate([ids, [np.iinfo(np.int64).max]])  # row -1 sorts last among equals
    left, right = CoverTree(queries), CoverTree(points)
    if not len(queries) or not len(points):
        return scores, found
    norm_q = np.sqrt((queries[left.centre] ** 2).sum(1))
    norm_p = np.sqrt((points[right.centre] ** 2).sum(1))
    radius = np.array(right.radius)
    centres = points[right.centre]

    def visit(q: int, nodes: np.ndarray) -> None:
        """Compare the queries under node ``q`` with the points under ``nodes``."""
        rows = left.rows[q]
        centre = queries[left.centre[q]]
        bound = (centres[nodes] @ centre + left.radius[q] * norm_p[nodes]
                 + radius[nodes] * (norm_q[q] + left.radius[q]))
        for at in np.argsort(-bound):
            # one more than the bound: it is rounded, and scores are whole numbers
            if bound[at] + 1 < np.maximum(scores[rows, -1], floor[rows]).min():
                break
            p = int(nodes[at])
            if right.children[p] and (not left.children[q] or radius[p] >= left.radius[q]):
                visit(q, np.array(right.children[p]))
            elif left.children[q]:
                for child in left.children[q]:
                    visit(child, np.array([p]))
            else:
                compare(rows, right.rows[p])

    def compare(rows: np.ndarray, cols: np.ndarray) -> None:
        new = queries[rows] @ points[cols].T
        new[query_ids[rows][:, None] == ids[cols][None, :]] = -np.inf
        both = np.concatenate([scores[rows], new], 1)
        where = np.concatenate([found[rows], np.broadcast_to(cols, new.shape)], 1)
        where = np.where(np.isneginf(both), -1, where)
        best = np.lexsort((order[where], -both), axis=1)[:, :k]
        scores[rows] = np.take_along_axis(both, best, 1)
        found[rows] = np.take_along_axis(where, best, 1)

    visit(0, np.array([0]))
    return scores, found


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


class Cells:
    """Balls around pivots that together hold all candidates."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        self.radius = np.zeros(len(pivots))
        self.shards = [1] * len(pivots)

    def place(self, vector: Column) -> Column:
        """The cell with the nearest pivot, and the distance to it."""
        pivots = self.pivots

        def nearest(vectors: pd.Series) -> pd.DataFrame:
            rows = _matrix(vectors, pivots.shape[1])
            square = (rows ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * rows @ pivots.T
            return pd.DataFrame({"cell": square.argmin(1), "away": np.sqrt(np.maximum(square.min(1), 0))})

        return F.pandas_udf(nearest, "cell int, away double")(vector)

    def measure(self, placed: DataFrame) -> None:
        """Learn the radius and the number of shards of every cell: one row per pivot."""
        for cell, away, n in placed.groupBy("cell").agg(F.max("away"), F.count("*")).collect():
            self.radius[cell], self.shards[cell] = away, -(-n // SHARD_ROWS)

    def shard(self, cell: Column) -> Column:
        """The shard of its cell that a row belongs to."""
        return F.pmod(F.xxhash64("vec_id"), F.get(F.lit(self.shards), cell)).cast("int")

    def most_promising(self, vector: Column) -> Column:
        """The cell whose pivot scores highest."""
        pivots = self.pivots

        def best(vectors: pd.Series) -> pd.Series:
            return pd.Series((_matrix(vectors, pivots.shape[1]) @ pivots.T).argmax(1))

        return F.pandas_udf(best, "int")(vector)

    def within_reach(self, vector: Column, floor: Column) -> Column:
        """The cells that may hold a match scoring ``floor`` or more."""
        pivots, radius = self.pivots, self.radius

        def reach(vectors: pd.Series, floors: pd.Series) -> pd.Series:
            rows = _matrix(vectors, pivots.shape[1])
            bound = rows @ pivots.T + np.sqrt((rows ** 2).sum(1))[:, None] * radius
            # one more than the bound: it is rounded, and scores are whole numbers
            return pd.Series([np.flatnonzero(b).astype(np.int32) for b in bound + 1 >= floors.to_numpy()[:, None]])

        return F.pandas_udf(reach, "array<int>")(vector, floor)


def _search(asked: DataFrame, points: DataFrame, k: int, width: int) -> DataFrame:
    """(query_id, vec_id, score): the k best in each shard for the queries sent to it.

    ``asked`` has vec_id, vector, floor, cell and shard.  A shard meets its queries in
    blocks, as many as their number asks for.
    """
    place = ["cell", "shard"]
    blocks = asked.groupBy(place).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    queries = asked.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    held = points.join(blocks, place).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, query_ids = held["vec_id"].to_numpy(np.int64), asked["vec_id"].to_numpy(np.int64)
        scores, found = best_matches(_matrix(asked["vector"], width), query_ids, _matrix(held["vector"], width), ids,
                                     k, asked["floor"].to_numpy(float))
        at, place = np.nonzero(found >= 0)
        return pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[found[at, place]],
                             "score": scores[at, place].astype(np.int64)})

    keys = [*place, "block"]
    return (queries.select("vec_id", "vector", "floor", *keys).groupBy(keys)
            .cogroup(held.select("vec_id", "vector", *keys).groupBy(keys))
            .applyInPandas(search, "query_id long, vec_id long, score long"))


def further_shards(queries: DataFrame, first: DataFrame, cells: Cells, k: int) -> DataFrame:
    """Every query once for each shard that may improve on its ``first`` matches, with its k-th score as floor."""
    floors = (first.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("floor"), F.count("*").alias("n"))
              .where(F.col("n") >= k).select("vec_id", F.col("floor").cast("double")))
    known = (queries.withColumnsRenamed({"cell": "first_cell", "shard": "first_shard"}).drop("floor")
             .join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))))
    return (known.withColumn("cell", F.explode(cells.within_reach(F.col("vector"), F.col("floor"))))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.get(F.lit(cells.shards), F.col("cell")) - 1)))
            .where((F.col("cell") != F.col("first_cell")) | (F.col("shard") != F.col("first_shard"))))


def top_matches(vectors: DataFrame, k: int = 10, factor: int = 1024, every: int = 100) -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    Reads vec_id and embedding; queries are the rows whose vec_id is divisible
    by ``every``, candidates all rows but the query's own id.  Components are
    turned into whole numbers by ``fixed_point`` first, so scores are exact as
    long as they stay below 2**53.  Vectors that are null or hold null or
    non-finite components take no part, nor do rows with a null vec_id;
    shorter vectors count as padded with zeros.  A vec_id that occurs in
    several rows is one query, with the smallest of its vectors; as a candidate
    each of its rows counts.  Of equal vectors only the k + 1 smallest ids can
    be among a query's matches, so only these are searched.

    Returns query_id, rank (from 1), vec_id and score; equal scores rank by
    smaller vec_id.  A query with fewer than k candidates has fewer rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = scratch(spark, "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    clean = (vectors.where(F.col("vec_id").isNotNull() & finite)
             .select("vec_id", fixed_point(F.col("embedding"), factor).alias("vector")))
    copy = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = stored(clean.withColumn("copy", copy).where(F.col("copy") <= k + 1), f"{folder}/candidates")
    total, width = candidates.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()

    wanted = min(MOST_CELLS, -(-total // SHARD_ROWS) or 1)
    pivots = candidates.where("copy = 1").orderBy(F.xxhash64("vector"), "vec_id").limit(wanted).toPandas()["vector"]
    cells = Cells(_matrix(pivots, width) if total else np.zeros((1, width)))
    placed = stored(candidates.withColumn("at", cells.place(F.col("vector"))).select("vec_id", "vector", "at.*"),
                    f"{folder}/placed")
    cells.measure(placed)
    points = placed.withColumn("shard", cells.shard(F.col("cell")))

    queries = stored(clean.where(F.pmod("vec_id", F.lit(every)) == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
                     .withColumn("cell", cells.most_promising(F.col("vector")))
                     .withColumn("shard", cells.shard(F.col("cell"))).withColumn("floor", F.lit(float("-inf"))),
                     f"{folder}/queries")
    first = stored(_search(queries, points, k, width), f"{folder}/first")
    further = _search(further_shards(queries, first, cells, k), points, k, width)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (first.unionByName(further).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
