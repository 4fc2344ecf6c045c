"""Quality rules by repetition: how much of a text lies in repeated n-grams and lines.

Texts are judged whole, many at once: a batch is split into words and lines,
which become numbers, and numpy works on the numbers of all its texts together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeline.llm.batches import lengths, numbered, slices
from citeline.session import ship_package

SPACES = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
# The largest share of a text's word characters that may repeat earlier n-grams
# of n words, and earlier lines.  Published limits for web text.
MOST_IN_NGRAMS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MOST_IN_LINES = 0.20
SLICE_BYTES = 4 << 20

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [*[f"in_{n}_grams" for n in MOST_IN_NGRAMS], "in_lines"]


def repeated_windows(owner: np.ndarray, word: np.ndarray, n: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows of ``n`` words found twice or more in the same text, and those but the first of each.

    Only the ascending positions ``among`` are looked at.  A rolling hash brings
    equal windows together; their words are then compared, so windows that
    only share a hash do not count.
    """
    among = among[:np.searchsorted(among, len(word) - n, side="right")]
    among = among[owner[among] == owner[among + n - 1]]
    key = owner[among].astype(np.uint64)
    for k in range(n):
        mixed = (word[among + k].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        key = key * np.uint64(0xD1342543DE82EF95) + (mixed ^ (mixed >> np.uint64(29)))
    order = np.argsort(key)
    order = np.sort(order[_beside_equal(key[order])])  # most windows are alone and skip the slower sort
    order = order[np.argsort(key[order], kind="stable")]
    a, b, key = among[order[:-1]], among[order[1:]], key[order]
    same = (key[:-1] == key[1:]) & (owner[a] == owner[b])
    for k in range(n):
        same &= word[a + k] == word[b + k]
    return np.unique(np.concatenate([a[same], b[same]])), np.sort(b[same])


def _beside_equal(values: np.ndarray) -> np.ndarray:
    """Which of the sorted ``values`` occur more than once."""
    equal = np.concatenate([[False], values[1:] == values[:-1], [False]])
    return equal[1:] | equal[:-1] if len(values) else equal[:0]


def covered(starts: np.ndarray, n: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``n`` that begins at one of ``starts``."""
    edges = np.zeros(length + 1, np.int64)
    edges[starts] += 1
    edges[starts + n] -= 1
    return np.cumsum(edges)[:length] > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """``MEASURES`` and ``SHARES`` of every text, as arrays in order of the texts."""
    n = len(texts)
    per_text = lambda owner, weight: np.bincount(owner, weight, n).astype(np.int64)
    owner, word, words = numbered(pc.split_pattern_regex(texts, SPACES))
    length = lengths(words)[word]
    real = length > 0
    owner, word, length = owner[real], word[real], length[real]
    chars = per_text(owner, length)
    out = {"n_words": per_text(owner, np.ones(len(owner))), "word_chars": chars,
           "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64)}

    line_owner, line, different = numbered(pc.split_pattern(texts, "\n"))
    inner = lengths(pc.replace_substring_regex(different, SPACES, ""))[line]
    full = inner > 0
    line_owner, line, inner = line_owner[full], line[full], inner[full]
    again = np.ones(len(line), bool)
    again[np.unique(line_owner * (len(different) + 1) + line, return_index=True)[1]] = False
    out["n_dup_lines"] = per_text(line_owner, again)
    found, _ = repeated_windows(owner, word, 3, np.arange(len(word)))
    out["n_repeat_words"] = per_text(owner, covered(found, 3, len(word)))

    share = lambda part: part / np.maximum(chars, 1)
    for size in MOST_IN_NGRAMS:  # a repeated window starts with a shorter one that is repeated too
        found, again_at = repeated_windows(owner, word, size, found)
        out[f"in_{size}_grams"] = share(per_text(owner, length * covered(again_at, size, len(word))))
    out["in_lines"] = share(per_text(line_owner, inner * again))
    return out


def measure_repetition(docs: DataFrame, base_failed: str = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words") -> DataFrame:
    """Measures of every text, and whether the quality rules keep it.

    Reads doc_id and text; null counts as empty.  Returns one row per input row:

    * doc_id, n_words, word_chars (characters in words), n_symbols,
      n_dup_lines (lines with a word that equal an earlier one) and
      n_repeat_words (words in windows of three found twice or more);
    * ``in_5_grams`` to ``in_10_grams``: the share of the word characters that lie
      in n-grams found earlier in the text, each character counted once, and
      ``in_lines``: the share in lines that equal an earlier one;
    * base_failed, by the given condition on the measures, and kept: false if
      base_failed or if a share is above its limit.

    Words are runs of characters other than ASCII white space.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                found = measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(texts)), *[pa.array(found[c]) for c in MEASURES + SHARES]],
                    ["doc_id", *MEASURES, *SHARES])
                at += len(texts)

    measured = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *[f"{c} long" for c in MEASURES],
                        *[f"{c} double" for c in SHARES]]))
    within = F.col("in_lines") <= MOST_IN_LINES
    for size, most in MOST_IN_NGRAMS.items():
        within = within & (F.col(f"in_{size}_grams") <= most)
    return measured.withColumn("base_failed", F.expr(base_failed)).withColumn("kept", ~F.col("base_failed") & within)
