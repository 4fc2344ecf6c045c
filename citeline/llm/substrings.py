"""Substring deduplication with suffix automata of reference shards.

A passage is repeated if some ``window`` consecutive words of it start anywhere
else as well.  Comparing every document with an automaton of every other is
quadratic, so documents meet only where they can share a window:

1. Every window is named by its anchor, the run of ``ANCHOR`` words in it with
   the smallest hash.  Equal windows have equal anchors.
2. Anchors seen once cannot lie in a repeated window.  For the others,
   documents hand out the stretch of words whose windows the anchor names.
3. Stretches are dealt to shards by anchor.  Each shard builds the suffix
   automaton of its distinct stretches while it streams them: the state
   reached tells how long a suffix has been read before (the matching
   statistics), and a length of ``window`` or more marks both places.

An anchor that very many stretches share, as at the edge of a passage that a
third of all documents hold, hands out single windows instead, dealt also by
their first and last words, which differ from document to document there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeline.llm.common import scratch, stored
from citeline.session import ship_package

ANCHOR = 8                # words per anchor
COMMON_ANCHOR = 20_000    # occurrences from which an anchor's windows are dealt one by one
SHARD_STRETCHES = 4_000   # aimed number of distinct stretches per automaton
MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").split()  # bytes split at ASCII white space only


class WindowNames:
    """Hashes of word runs and the anchors of a document's windows."""

    def __init__(self, window: int):
        self.window, self.run, self.known = window, min(ANCHOR, window), {}

    def _word_hashes(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > 500_000:
            known.clear()
        out = []
        for w in words:
            h = known.get(w)
            if h is None:
                h = known[w] = xxhash.xxh64_intdigest(w)
            out.append(h)
        return np.array(out, np.uint64)

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the run at each word, and the anchor of each window."""
        if len(words) < self.window:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        single = self._word_hashes(words)
        n = len(words) - self.run + 1
        runs = np.zeros(n, np.uint64)
        for k in range(self.run):
            runs = (runs ^ single[k:k + n]) * MIX
            runs ^= runs >> np.uint64(31)
        least, width, wanted = runs, 1, self.window - self.run + 1
        while width < wanted:  # minimum over ``wanted`` neighbours by doubling
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        return runs, least


def _anchor_batches(window: int):
    def run(batches):
        names = WindowNames(window)
        for batch in batches:
            anchors, keys, counts = [], [], []
            for key, text in zip(batch.column("text_hash").to_pylist(), batch.column("text")):
                runs, least = names.of(split_words(text.as_py()))
                found = np.unique(least)
                # every place of an anchor counts: equal windows may overlap
                at = np.minimum(np.searchsorted(found, runs), max(0, len(found) - 1))
                n = np.bincount(at[found[at] == runs], minlength=len(found)) if len(found) else at
                anchors.append(found)
                counts.append(n)
                keys.append(np.full(len(found), key, np.int64))
            if anchors:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(anchors).view(np.int64)), pa.array(np.concatenate(keys)),
                     pa.array(np.concatenate(counts).astype(np.int64))], ["anchor", "text_hash", "n"])
    return run


def _stretch_batches(window: int):
    """Rows (shard key, stretch, text_hash, text_check, start) of the windows under shared anchors."""
    def run(batches):
        names = WindowNames(window)
        for batch in batches:
            rows: list[tuple] = []
            for text, shared, common, *key in zip(*[batch.column(c) for c in (
                    "text", "shared", "common", "text_hash", "text_check")]):
                words = split_words(text.as_py())
                runs, least = names.of(words)
                key = [k.as_py() for k in key]
                common = set(common.as_py())
                starts = np.flatnonzero(np.diff(least, prepend=~least[:1]))
                ends = np.append(starts[1:], len(least))
                named = least.view(np.int64)
                edges = (least ^ runs[:len(least)] * MIX ^ runs[window - names.run:]) * MIX
                for i in np.flatnonzero(np.isin(named[starts], shared.values.to_numpy())):
                    a, z, anchor = int(starts[i]), int(ends[i]), int(named[starts[i]])
                    if anchor not in common:
                        rows.append((anchor, b" ".join(words[a:z + window - 1]), *key, a))
                        continue
                    rows += [(int(e), b" ".join(words[s:s + window]), *key, s)
                             for s, e in enumerate(edges[a:z].view(np.int64), a)]
            if rows:
                anchor, stretch, text_hash, text_check, start = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), pa.array(stretch, pa.binary()), pa.array(text_hash, pa.int64()),
                     pa.array(text_check, pa.int64()), pa.array(start, pa.int32())],
                    ["anchor", "stretch", "text_hash", "text_check", "start"])
    return run


def repeated_windows(stretches: list[list[bytes]], window: int) -> list[np.ndarray]:
    """For each stretch, which of its windows also start elsewhere in ``stretches``.

    Builds one suffix automaton over all stretches, each followed by a mark
    of its own that no match can cross.  After each word, the suffix link of
    the newest state gives the longest suffix read before.
    """
    step, link, size, end = [{}], [-1], [0], [-1]
    flags = [np.zeros(max(0, len(s) - window + 1), bool) for s in stretches]
    place: list[tuple[int, int]] = []  # stretch and word of every position
    done: set[int] = set()             # states whose first window is marked already
    last = 0
    for number, words in enumerate(stretches):
        for at, word in enumerate([*words, number]):
            here = len(place)
            place.append((number, at))
            new = len(step)
            step.append({})
            link.append(0)
            size.append(size[last] + 1)
            end.append(here)
            p = last
            while p >= 0 and word not in step[p]:
                step[p][word] = new
                p = link[p]
            if p >= 0:
                q = step[p][word]
                if size[p] + 1 == size[q]:
                    link[new] = q
                else:
                    copy = len(step)
                    step.append(dict(step[q]))
                    link.append(link[q])
                    size.append(size[p] + 1)
                    end.append(end[q])
                    link[q] = link[new] = copy
                    while p >= 0 and step[p].get(word) == q:
                        step[p][word] = copy
                        p = link[p]
            last = new
            state = link[new]
            if size[state] >= window:
                flags[number][at - window + 1] = True
                while size[link[state]] >= window:  # up to the state of exactly this window
                    state = link[state]
                if state not in done:
                    done.add(state)
                    other, word_at = place[end[state]]
                    flags[other][word_at - window + 1] = True
    return flags


def _judge_shard(window: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["stretch_hash"])
        flags = repeated_windows([s.split() for s in shard["stretch"]], window)
        several = shard["n"].to_numpy() > 1
        spans = []
        for f, all_repeat in zip(flags, several):
            edges = np.flatnonzero(np.diff((f | all_repeat).astype(np.int8), prepend=0, append=0))
            spans.append((edges + np.tile([0, window - 1], len(edges) // 2)).astype(np.int32))
        out = pd.DataFrame({"anchor": shard["anchor"], "stretch_hash": shard["stretch_hash"], "spans": spans})
        return out[out["spans"].map(len) > 0]
    return run


def _removal_batches(batches):
    import hashlib
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = split_words(text.as_py())
            n_words.append(len(words))
            if spans.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                edges = spans.values.to_numpy()
                np.add.at(change, edges[::2], 1)
                np.add.at(change, edges[1::2], -1)
                gone = np.cumsum(change[:-1]) > 0
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8"))
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in batch.schema.names if c not in ("text", "spans")],
             pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            [*[c for c in batch.schema.names if c not in ("text", "spans")], "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts elsewhere.

    Elsewhere may be the same document.  All runs are judged on the input, so
    no copy of a repeated passage stays.  Reads doc_id and text.  Returns one
    row per input row: doc_id, n_words, n_removed and kept_text (the words
    left, joined by single spaces).  Null and empty texts have no words; texts
    shorter than ``window`` words stay whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch(spark, "substrings")
    # Texts that share the first hash only share the anchors to look for; cuts go by both hashes.
    texts = docs.select("doc_id", F.xxhash64("text", F.length("text")).alias("text_hash"),
                        F.xxhash64(F.lit("check"), "text").alias("text_check"), "text")
    anchors = stored(texts.select("text_hash", "text").mapInArrow(
        _anchor_batches(window), "anchor long, text_hash long, n long"), f"{folder}/anchors")
    shared = anchors.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1")
    # Copies of a text have the same anchors: one entry per text, not per row.
    by_text = (anchors.select("anchor", "text_hash").distinct().join(shared, "anchor").groupBy("text_hash")
               .agg(F.collect_list("anchor").alias("shared"),
                    F.collect_list(F.when(F.col("total") >= COMMON_ANCHOR, F.col("anchor"))).alias("common")))
    stretches = stored(
        texts.select("text_hash", "text_check", "text").join(by_text, "text_hash")
        .mapInArrow(_stretch_batches(window), "anchor long, stretch binary, text_hash long, text_check long, start int")
        .withColumn("stretch_hash", F.xxhash64("stretch")), f"{folder}/stretches")
    distinct = stretches.groupBy("anchor", "stretch_hash").agg(F.count("*").alias("n"), F.first("stretch").alias("stretch"))
    shards = stretches.agg(F.approx_count_distinct("stretch_hash")).first()[0] // SHARD_STRETCHES + 1
    judged = (distinct.groupBy(F.pmod("anchor", F.lit(shards))).applyInPandas(
        _judge_shard(window), "anchor long, stretch_hash long, spans array<int>"))
    shift = F.transform("spans", lambda x: x + F.col("start"))
    removed = (stretches.select("anchor", "stretch_hash", "text_hash", "text_check", "start").distinct()
               .join(judged, ["anchor", "stretch_hash"])
               .groupBy("text_hash", "text_check").agg(F.flatten(F.collect_list(shift)).alias("spans")))
    return (texts.join(removed, ["text_hash", "text_check"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_removal_batches, "doc_id long, n_words long, n_removed long, kept_text string"))
