"""Byte-level BPE encoding and decoding with a rank file.

Merging uses a queue of merge ranks: every rank has a bucket of positions, and
a two-level bitmap of the ranks whose buckets hold something finds the next
rank by two find-first-set steps.  Its cost per merge does not depend on the
length of the piece, so a piece of a million letters takes time in proportion.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from citeline.session import ship_package

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 1_400_000  # runs and pieces whose ids a worker remembers
QUEUED = 500        # pieces merged through one queue
END = b"\xff"       # a byte that UTF-8 never uses
BITS = [1 << k for k in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def default_rank_file() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class RankQueue:
    """Merges pieces; all that are passed together share one queue.

    ``END`` stands between pieces.  No pair in the table of ranks holds it, so
    nothing merges across it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token: rank for token, rank in ranks.items() if len(token) == 1 or END not in token}
        single = [bytes([b]) for b in range(256)]
        self.tokens = np.array([self.ranks.get(a, -1) for a in single])
        self.pairs = np.array([self.ranks.get(a + b, -1) for a in single for b in single])

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of every piece: the lowest-ranked neighbours merge first, the leftmost of equals."""
        text = END + END.join(pieces) + END
        n, rank_of, push, pop = len(text), self.ranks.get, heapq.heappush, heapq.heappop
        codes = np.frombuffer(text, np.uint8).astype(np.int64)
        token = self.tokens[codes].tolist()
        due = [*self.pairs[codes[:-1] << 8 | codes[1:]].tolist(), -1]  # rank of the pair that starts at i
        after = list(range(1, n + 2))           # start of the part that follows the one at i
        before = list(range(-1, n))
        buckets = defaultdict(list)
        for i, rank in enumerate(due):
            buckets[rank].append(i)
        del buckets[-1]
        low: dict[int, int] = defaultdict(int)  # bit r % 256 of word r // 256: bucket r holds something
        for rank in buckets:
            low[rank >> 8] |= BITS[rank & 255]
        top = sum(1 << word for word in low)    # bit w: word w has a bit set
        while top:
            word = (top & -top).bit_length() - 1
            rank = word << 8 | (low[word] & -low[word]).bit_length() - 1
            bucket, least = buckets[rank], rank
            while bucket and least >= rank:     # until a pair turns up that comes before this bucket
                i = pop(bucket)
                if due[i] != rank:              # the pair changed since it was queued
                    continue
                gone, left = after[i], before[i]
                after[i] = end = after[gone]
                before[end] = i
                token[i], due[gone] = rank, -1
                for at, pair in ((i, text[i:after[end]]), (left, text[left:end])):
                    due[at] = new = rank_of(pair, -1)
                    if new >= 0:
                        if not buckets[new]:
                            low[new >> 8] |= BITS[new & 255]
                            top |= 1 << (new >> 8)
                            if new < least:
                                least = new
                        push(buckets[new], at)
            if not bucket:
                low[word] ^= BITS[rank & 255]
                if not low[word]:
                    top ^= 1 << word
        packed, ids, i = [], [], 1
        while i < n:
            if text[i] == 255:
                packed.append(array("I", ids).tobytes())
                ids = []
            else:
                ids.append(token[i])
            i = after[i]
        return packed


class Encoder:
    """Encodes texts; remembers the ids of runs between single spaces.

    No piece of the split pattern crosses a single space between two other
    characters, except to begin with it, so such runs can be encoded apart.
    A full memory keeps what the latest texts used.
    """

    RUNS = re.compile(r" (?=\S)(?<=\S )")
    PIECES = regex.compile(SPLIT_PATTERN)

    def __init__(self, ranks: dict[bytes, int]):
        self.source = ranks
        self.queue = RankQueue(ranks)
        self.known: dict[str, bytes] = {}

    def _runs(self, text: str) -> list[str]:
        first, *rest = text.split(" ")
        if [first, *rest] != text.split():  # other white space than single spaces
            first, *rest = self.RUNS.split(text)
        return [first, *[" " + run for run in rest]]

    def _learn(self, runs: list[str]) -> None:
        """Add the ids of ``runs`` and of their pieces, which are runs as well."""
        known = self.known
        # A space and letters are one piece, as most runs are.
        cut = {run: self.PIECES.findall(run) for run in runs if not (run[1:].isalpha() and (run[0] == " " or run[0].isalpha()))}
        pieces = {run for run in runs if run not in cut}.union(*cut.values())
        new = [piece for piece in pieces if piece not in known]
        for i in range(0, len(new), QUEUED):
            part = new[i:i + QUEUED]
            known.update(zip(part, self.queue.merge([piece.encode("utf-8") for piece in part])))
        for run, parts in cut.items():
            known[run] = b"".join([known[piece] for piece in parts])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        split = [self._runs(text) for text in texts]
        used = set().union(*split)
        self._learn([run for run in used if run not in self.known])
        ids = [b"".join(map(self.known.__getitem__, runs)) for runs in split]
        if len(self.known) > CACHED:
            self.known = {run: self.known[run] for run in used}
        return ids


_latest: list[Encoder] = []


def worker_encoder(ranks: dict[bytes, int]) -> Encoder:
    """This process's encoder, with what it learned in earlier tasks if they used the same ranks."""
    if not _latest or _latest[0].source is not ranks:
        _latest[:] = [Encoder(ranks)]
    return _latest[0]


def _with_column(batch: pa.RecordBatch, values: list[bytes], name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())], [*batch.schema.names, name])


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``text`` by ``ids``: its token ids, four little-endian bytes each.

    The whole text is encoded, without special tokens; null counts as empty
    and has no ids.  An earlier column ``ids`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)  # a rank file, about a megabyte
    rest = docs.select(*[c for c in docs.columns if c.lower() not in ("text", "ids")], "text")

    def run(batches):
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                yield _with_column(part.select(part.schema.names[:-1]), ids, "ids")

    return rest.mapInArrow(run, f"{_fields(rest.drop('text'))}, ids binary".lstrip(", "))


def decode_ids(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give no bytes."""
    rows = rows.drop("decoded")
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches):
        tokens = [b""] * (max(shared.value.values(), default=-1) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [b"".join(map(tokens.__getitem__, memoryview(x.as_py() or b"").cast("I")))
                         for x in part.column("ids")]
                yield _with_column(part, texts, "decoded")

    return rows.mapInArrow(run, f"{_fields(rows)}, decoded binary")
