"""URL rules: a blocked Bloom filter in front of an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20  # 64-bit blocks of the filter: 8 MB, whatever the number of rules


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _bits(key: Column) -> Column:
    """The four bits that a key sets in its block."""
    h = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("long")
    mask = None
    for i in range(4):
        # the shift count is an int column, so written as SQL function calls
        bit = F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        mask = bit if mask is None else mask.bitwiseOR(bit)
    return mask


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path.  The longest fitting rule decides (of equal ones, the greater
    verdict); without one the verdict is ``default``.

    Every URL yields the keys that a fitting rule could have: each host suffix
    with each path prefix of a listed length.  A Bloom filter of the rules'
    keys, of bounded size and therefore broadcast, lets possible hits through;
    an exact hash join with the rules removes the false ones.

    Returns one row per input row: page_id, host, path, rule (null without
    one), verdict.  A null URL or one without ``://`` has empty host and path.
    """
    listed = (rules.select(F.concat("host", "path").alias("key"), "host", "path", "verdict")
              .where("key IS NOT NULL").groupBy("key", "host", "path").agg(F.max("verdict").alias("verdict")))
    n, labels, lengths = listed.agg(
        F.count("*"), F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    blocks = min(MAX_BLOCKS, 1 << max(4, (n // 4).bit_length()))
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")
    bloom = listed.select(block, _bits(F.col("key")).alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("bits"))

    host, path = split_url(F.col("url"))
    urls = pages.select(host.alias("host"), path.alias("path")).where("host != '' OR path != ''").distinct()
    parts = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels or 1))),
                           lambda k: F.array_join(F.slice(parts, -k, k), "."))
    fitting = F.filter(F.array(*[F.lit(x) for x in sorted(lengths)]) if lengths else F.array().cast("array<int>"),
                       lambda k: k <= F.length("path"))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(
        fitting, lambda k: F.concat(s, F.substring(F.col("path"), F.lit(1), k)))))
    probes = urls.select("host", "path", F.explode(keys).alias("key"))
    possible = (probes.withColumn("block", block).join(F.broadcast(bloom), "block")
                .where(F.col("bits").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
                .select("host", "path", "key"))
    found = possible.join(listed.select("key", "verdict").hint("shuffle_hash"), "key")
    decided = (found.groupBy("host", "path")
               .agg(F.max(F.struct(F.length("key").alias("n"), "verdict", "key")).alias("best")))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).join(decided, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", F.col("best.key").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
