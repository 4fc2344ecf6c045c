"""Ranked lexical search with Block-Max MaxScore over an index of shards.

A shard indexes some thousand documents.  Each of its posting lists is cut
into compressed blocks, and a block carries the pairs (occurrences, document
length) that can be its best match.  They give exact bounds under any corpus
statistics, so an index stays right when documents are added.

A search goes through a task's shards one by one and keeps the best k documents
per item.  The worst of these is the threshold: lists whose bounds together lie
under it cannot bring a new document in (they are not essential), and what they
add to documents of the essential lists is first bounded by their blocks'
maxima.  Only blocks that may still matter are decompressed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeline.llm.batches import numbered, slices
from citeline.llm.common import scratch, stored
from citeline.session import ship_package

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_BYTES = 16 << 20    # text in a shard
BLOCK = 128               # postings in a block
SEARCH_TERMS = 100_000    # about as many terms of items are searched at once

INDEX = """shard long, term string, df long, docs array<struct<doc_id: long, length: int>>,
    blocks array<struct<first: int, peaks: array<struct<tf: int, length: int>>, postings: binary>>"""


# ---------------------------------------------------------------- postings


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers as bytes of seven bits, lowest first, the last without its high bit; and where each starts."""
    size = np.ones(len(values), np.int64)
    for k in range(1, 5):
        size += values >= 1 << (7 * k)
    at = np.concatenate([[0], np.cumsum(size)])
    out = np.zeros(at[-1], np.uint8)
    for k in range(5):
        has = np.flatnonzero(size > k)
        out[at[has] + k] = (values[has] >> (7 * k) & 127) | np.where(size[has] > k + 1, 128, 0)
    return out, at


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` made into ``data``."""
    ends = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts) if len(data) else ends


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every pair of a start and a size."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def index_texts(ids: pa.Array, texts: pa.Array, shard: int) -> pa.RecordBatch:
    """The rows of one shard: its documents under the null term, then a row per term."""
    owner, number, terms = numbered(pc.split_pattern_regex(pc.ascii_lower(texts), BREAKS))
    empty = pc.index(terms, "").as_py()
    owner, number = owner[number != empty], number[number != empty]
    length = np.bincount(owner, minlength=len(texts))
    key, tf = np.unique(number * len(texts) + owner, return_counts=True)
    term, doc = key // len(texts), key % len(texts)

    places = np.arange(len(key))
    lists = np.flatnonzero(np.diff(term, prepend=-1))
    df = np.diff(np.append(lists, len(key)))
    starts_block = (places - np.repeat(lists, df)) % BLOCK == 0
    firsts = np.flatnonzero(starts_block)
    sizes = np.diff(np.append(firsts, len(key)))
    block = np.cumsum(starts_block) - 1

    # A block holds the gaps between its documents, then their occurrences.
    values = np.empty(2 * len(key), np.int64)
    gap_at = places + firsts[block]
    values[gap_at] = np.where(starts_block, 0, np.diff(doc, prepend=0))
    values[gap_at + sizes[block]] = tf - 1
    data, at = pack(values)

    # In order of falling occurrences, only ever shorter documents can score higher.
    order = np.lexsort((length[doc], -tf, block))
    shortest = np.minimum.accumulate(length[doc][order] - block[order] * (length.max(initial=0) + 1))
    peak = order[np.diff(shortest, prepend=1 << 62) < 0]
    peak_at = np.append(np.searchsorted(block[peak], np.arange(len(firsts))), len(peak))

    kinds = {f.name: f.type for f in _arrow_schema()}
    struct = lambda kind, *arrays: pa.StructArray.from_arrays(
        [a if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(arrays, kind)], fields=list(kind))
    block_kind = kinds["blocks"].value_type
    peak_kind = block_kind.field("peaks").type.value_type
    ends = lambda numbers: pa.array(numbers, pa.int32())
    peaks = pa.ListArray.from_arrays(ends(peak_at), struct(peak_kind, tf[peak], length[doc][peak]))
    cuts = ends(at[np.append(2 * firsts, len(values))])
    payload = pa.Array.from_buffers(pa.binary(), len(firsts), [None, cuts.buffers()[1], pa.py_buffer(data.tobytes())])
    listed = ends([0, *np.append(block[lists], len(firsts))])
    docs = pa.ListArray.from_arrays(ends([0] + [len(texts)] * (len(lists) + 1)),
                                    struct(kinds["docs"].value_type, ids, length))
    n = len(lists) + 1
    words = pa.concat_arrays([pa.nulls(1, pa.string()), terms.take(pa.array(term[lists]))])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, shard)), words, pa.array(np.concatenate([[0], df])), docs,
         pa.ListArray.from_arrays(listed, struct(block_kind, doc[firsts], peaks, payload))],
        ["shard", "term", "df", "docs", "blocks"])


def _arrow_schema() -> pa.Schema:
    doc = pa.struct([("doc_id", pa.int64()), ("length", pa.int32())])
    peak = pa.struct([("tf", pa.int32()), ("length", pa.int32())])
    block = pa.struct([("first", pa.int32()), ("peaks", pa.list_(peak)), ("postings", pa.binary())])
    return pa.schema([("docs", pa.list_(doc)), ("blocks", pa.list_(block))])


def build_index(docs: DataFrame) -> DataFrame:
    """Index the whole ``text`` of every document; a row per shard and term.

    Reads doc_id and text.  Terms are runs of ASCII letters and digits and of
    other characters beyond ASCII; only A-Z are put in small letters.  A null text has no term;
    rows with a null doc_id are left out.  A shard's row with the null term lists its
    documents.  Write the result before searching it: a shard's number is that
    of the task that made it.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        made = 0
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            for texts in slices(batch.column("text"), SHARD_BYTES):
                yield index_texts(ids.slice(at, len(texts)), texts, (TaskContext.get().partitionId() << 32) + made)
                at, made = at + len(texts), made + 1

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, INDEX)


# ------------------------------------------------------------------ search


class Shard:
    """One shard's posting lists, decompressed block by block when asked for."""

    def __init__(self, rows: pa.Table, mean: tuple[int, int]):
        docs = rows["docs"].combine_chunks()
        own = pc.list_flatten(docs)
        self.ids = own.field("doc_id").to_numpy()
        self.norm = self._norm(own.field("length").to_numpy().astype(np.int64), mean)
        self.row = {t: i for i, t in enumerate(rows["term"].to_pylist())}
        lists = rows["blocks"].combine_chunks()
        blocks = pc.list_flatten(lists)
        peaks = pc.list_flatten(blocks.field("peaks"))
        self.df = rows["df"].to_numpy()
        self.list_at = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        self.first = blocks.field("first").to_numpy().astype(np.int64)
        self.payload = blocks.field("postings")
        peak_at = np.cumsum([0, *pc.list_value_length(blocks.field("peaks")).to_numpy()])
        impact = self.impact(peaks.field("tf").to_numpy().astype(np.int64),
                             self._norm(peaks.field("length").to_numpy().astype(np.int64), mean))
        self.block_max = np.maximum.reduceat(impact, peak_at[:-1]) if len(impact) else impact
        self.open: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _norm(length: np.ndarray, mean: tuple[int, int]) -> np.ndarray:
        """The weight of a document's length; ``mean`` is (documents, terms in them)."""
        return 75 + 25 * length * mean[0] // mean[1]

    @staticmethod
    def impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * tf // (1000 * tf + 12 * norm)

    def blocks(self, row: int) -> slice:
        return slice(self.list_at[row], self.list_at[row + 1])

    def postings(self, row: int, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of a list, right in the given blocks (counted from 0; all by default)."""
        first, df = self.first[self.blocks(row)], int(self.df[row])
        if row not in self.open:  # a closed block repeats its first document, so the list stays sorted
            sizes = np.minimum(BLOCK, df - BLOCK * np.arange(len(first)))
            self.open[row] = np.repeat(first, sizes), np.zeros(df, np.int64), np.zeros(len(first), bool)
        docs, impacts, done = self.open[row]
        wanted = np.zeros(len(first), bool)
        wanted[slice(None) if blocks is None else blocks] = True
        new = np.flatnonzero(wanted & ~done)
        if len(new):
            data = b"".join(self.payload[int(self.list_at[row] + b)].as_py() for b in new)
            values = unpack(np.frombuffer(data, np.uint8))
            sizes = np.minimum(BLOCK, df - BLOCK * new)
            gaps = _spread(2 * (np.cumsum(sizes) - sizes), sizes)
            run = np.cumsum(values[gaps])
            starts = np.cumsum(sizes) - sizes
            at = _spread(BLOCK * new, sizes)
            docs[at] = run + np.repeat(first[new] - run[starts], sizes)
            tf = values[gaps + np.repeat(sizes, sizes)] + 1
            impacts[at] = self.impact(tf, self.norm[docs[at]])
            done[new] = True
        return docs, impacts


class Best:
    """The k best documents of an item so far: higher scores, then smaller ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def threshold(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[best], ids[best]


def search_shard(shard: Shard, terms: dict[str, int], best: Best) -> None:
    """Put the shard's best documents for weighted ``terms`` into ``best``."""
    known = [(shard.row[t], w) for t, w in terms.items() if w > 0 and t in shard.row]
    bounds = [int(shard.block_max[shard.blocks(row)].max()) * w for row, w in known]
    order = sorted(range(len(known)), key=lambda i: -bounds[i])
    known = [known[i] for i in order]
    rest = np.cumsum([0, *[bounds[i] for i in reversed(order)]])[::-1]  # most that lists i, i + 1, ... can add
    seen = np.zeros(len(shard.ids), bool)
    for i, (row, weight) in enumerate(known):
        if rest[i] < best.threshold:
            return  # the lists left are not essential
        docs, impacts = shard.postings(row)
        new = ~seen[docs]
        seen[docs] = True
        docs, scores = docs[new], impacts[new] * weight
        for j in range(i + 1, len(known)):
            row, weight = known[j]
            first, highest = shard.first[shard.blocks(row)], shard.block_max[shard.blocks(row)] * weight
            block = np.searchsorted(first, docs, side="right") - 1
            most = np.where(block >= 0, highest[block], 0)
            alive = scores + most + rest[j + 1] >= best.threshold
            docs, scores, block = docs[alive], scores[alive], block[alive]
            if not len(docs):
                break
            held = np.flatnonzero(block >= 0)
            listed, impacts = shard.postings(row, np.unique(block[held]))
            at = np.minimum(np.searchsorted(listed, docs[held]), len(listed) - 1)
            scores[held] += np.where(listed[at] == docs[held], impacts[at], 0) * weight
        good = scores >= best.threshold
        best.add(scores[good], shard.ids[docs[good]])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one shard after the other, from batches sorted by shard."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        cuts = np.flatnonzero(np.diff(table["shard"].to_numpy())) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(table)]):
            part = table.slice(start, stop - start)
            if held and held[0]["shard"][0] != part["shard"][0]:
                yield pa.concat_tables(held)
                held = []
            held.append(part)
    if held:
        yield pa.concat_tables(held)


def term_counts(items: DataFrame) -> DataFrame:
    """(item_id, term, times) of every item's text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text: Column = F.translate("text", upper, upper.lower())
    once = items.where("item_id IS NOT NULL").groupBy("item_id").agg(F.min("text").alias("text"))
    return (once.select("item_id", F.explode(F.regexp_extract_all(text, F.lit(TERM), F.lit(0))).alias("term"))
            .groupBy("item_id", "term").agg(F.count("*").alias("times")))


def search(index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents of ``index`` for each item: item_id, rank (from 1), doc_id, score.

    Reads item_id and text of ``items``; an item_id that occurs in several rows
    is one item, with the smallest of its texts, and a null one is left out.
    A score adds up, for each term of the item with its repeats, a weight that
    falls with the number of documents holding the term times an impact that
    rises with its occurrences and falls with the document's length; all in
    whole numbers, so results never depend on the order of work.  Scores are above 0,
    equal ones rank by smaller doc_id.

    Items are searched in blocks of about ``SEARCH_TERMS`` terms, which is what
    every task holds of them.
    """
    spark = index.sparkSession
    ship_package(spark)
    folder = scratch(spark, "search")
    asked = stored(term_counts(items), f"{folder}/terms")
    length = F.aggregate("docs", F.lit(0).cast("long"), lambda sum_, d: sum_ + d["length"])
    mean = tuple(index.where("term IS NULL").select(F.size(F.filter("docs", lambda d: d["length"] > 0)).alias("n"), length.alias("l"))
                 .agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(0))).first())
    parts = -(-asked.count() // SEARCH_TERMS)
    found = [_search_block(index, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), mean, k)
             .write.parquet(f"{folder}/best/part={part}") for part in range(parts if mean[1] else 0)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = spark.read.parquet(f"{folder}/best")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(index: DataFrame, asked: DataFrame, mean: tuple[int, int], k: int) -> DataFrame:
    """(item_id, doc_id, score): every task's k best documents for each item in ``asked``."""
    terms = F.broadcast(asked.select("term").distinct())  # at most about SEARCH_TERMS
    lists = index.where("term IS NOT NULL").join(terms, "term", "left_semi")
    df = {r["term"]: r["df"] for r in lists.groupBy("term").agg(F.sum("df").alias("df")).collect()}
    items: dict[int, dict[str, int]] = {}
    for r in asked.where("term IS NOT NULL").collect():
        if r["term"] in df:
            weight = math.floor(1000 * math.log((2 * mean[0] + 2) / (2 * df[r["term"]] + 1)))
            items.setdefault(r["item_id"], {})[r["term"]] = weight * r["times"]
    shared = index.sparkSession.sparkContext.broadcast(items)

    def run(batches):
        best = {item: Best(k) for item in shared.value}
        for rows in _shards(batches):
            shard = Shard(rows, mean)
            for item, weights in shared.value.items():
                search_shard(shard, weights, best[item])
        for item, b in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(b.ids), item)), pa.array(b.ids), pa.array(b.scores)],
                                             ["item_id", "doc_id", "score"])

    needed = lists.select(index.columns).unionByName(index.where("term IS NULL"))
    return (needed.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(run, "item_id long, doc_id long, score long"))
