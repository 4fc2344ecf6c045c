"""Personal data: pattern seeds, and identifiers found by the contexts they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeline.llm.common import WORD_PATTERN, scratch, stored

# Seeds by kind, leftmost and non-overlapping.  Written without backtracking:
# a match starts where a run of its characters starts or the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

KINDS = ["email", "ip", "card", "phone"]
SPACES = " \t\n\x0b\x0c\r"
# The last whole word, with white space in front, before the word that ends a text.
LAST_WORD = f"(?<=[{SPACES}])([^{SPACES}]++)[{SPACES}]++[^{SPACES}]*+$"
CONFIDENT = 0.8       # least score of a pattern that discovers identifiers
LEAST_SEEDS = 5       # least number of different seeds a pattern must have met


def find_spans(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as array<struct<start int, end int, found string, before string>>.

    Offsets are code points.  ``before`` is the text between the previous
    match and this one.  Starts are prefix sums over the lengths of what lies
    between matches and of the matches; they are taken over blocks of
    about the square root of their number.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    add = lambda numbers: F.aggregate(numbers, F.lit(0), lambda a, x: a + x)

    def spans(s: Column) -> Column:
        return F.transform(s["found"], lambda m, i: F.struct(
            (add(F.slice(s["sums"], F.lit(1), F.floor(i / s["side"]).cast("int")))
             + add(F.slice(s["steps"], F.floor(i / s["side"]).cast("int") * s["side"] + 1, i % s["side"]))
             + F.length(F.get(s["gaps"], i))).alias("start"),
            m.alias("found"), F.get(s["gaps"], i).alias("before")))

    # One-element arrays name what the inner functions use, so it is computed once.
    parts = F.array(F.struct(found.alias("found"), gaps.alias("gaps")))
    stepped = F.transform(parts, lambda p: F.struct(
        p["found"].alias("found"), p["gaps"].alias("gaps"),
        F.transform(p["found"], lambda m, i: F.length(m) + F.length(F.get(p["gaps"], i))).alias("steps"),
        F.ceil(F.sqrt(F.size(p["found"]))).cast("int").alias("side")))
    summed = F.transform(stepped, lambda p: F.struct(
        p["found"].alias("found"), p["gaps"].alias("gaps"), p["steps"].alias("steps"), p["side"].alias("side"),
        F.transform(F.sequence(F.lit(0), p["side"] - 1),
                    lambda b: add(F.slice(p["steps"], b * p["side"] + 1, p["side"]))).alias("sums")))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.element_at(F.transform(summed, spans), 1))


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.floor(c.cast("int") * 2 / 10).cast("int") + c.cast("int") * 2 % 10))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


SEEDS = {
    "email": (EMAIL, "@", lambda m: F.lit(True)),
    "ip": (IP, ".", lambda m: ~F.regexp_like(m, F.lit(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)"))),
    "card": (CARD, None, lambda m: F.when(F.length(_digits(m)).between(13, 19), passes_luhn(_digits(m))).otherwise(False)),
    "phone": (PHONE, "+", lambda m: F.length(_digits(m)).between(9, 15)),
}


def _spans_of_kind(text: Column, kind: str) -> Column:
    pattern, needs, valid = SEEDS[kind]
    spans = F.transform(
        F.filter(find_spans(text, pattern), lambda s: valid(s["found"])),
        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                           (s["start"] + F.length(s["found"])).alias("end")))
    if needs:  # most texts hold no such character and skip the search
        spans = F.when(F.contains(text, F.lit(needs)), spans)
    return F.coalesce(spans, F.array().cast("array<struct<kind:string,start:int,end:int>>"))


def seed_spans(text: Column) -> Column:
    """All seed entities of a text: array<struct<kind, start, end>>, by kind, then start."""
    return F.concat(*[_spans_of_kind(text, kind) for kind in KINDS])


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def seed_contexts(text: Column) -> Column:
    """The word before every seed: array<struct<kind, seed, context>>.

    ``context`` is in small letters.  It is null where a seed is the first
    word or where only the end of another seed of its kind stands before it.
    """
    def of_kind(kind: str) -> Column:
        pattern, _, valid = SEEDS[kind]
        # Only at the start of the text does ``before`` begin with a whole word.
        before = lambda s: F.when(s["start"] == F.length(s["before"]), F.concat(F.lit(" "), s["before"])).otherwise(s["before"])
        word_before = lambda s: F.nullif(F.lower(F.regexp_extract(before(s), LAST_WORD, 1)), F.lit(""))
        return F.transform(F.filter(find_spans(text, pattern), lambda s: valid(s["found"])),
                           lambda s: F.struct(F.lit(kind).alias("kind"), s["found"].alias("seed"), word_before(s).alias("context")))

    none = F.array().cast("array<struct<kind:string,seed:string,context:string>>")
    return F.concat(*[F.coalesce(of_kind(kind), none) for kind in KINDS])


def _words(text: Column) -> Column:
    """The words of a text in small letters."""
    return F.split(F.lower(F.trim(text, F.lit(SPACES))), f"[{SPACES}]+")


def _bigrams(rows: DataFrame) -> DataFrame:
    """(context, word): every word that follows another, in small letters."""
    after = lambda words: F.slice(words, F.lit(2), F.size(words))
    return (rows.select(_words(F.col("text")).alias("context")).select("context", after(F.col("context")).alias("word"))
            .select(F.inline(F.arrays_zip("context", "word"))).where("word IS NOT NULL"))


def confident_contexts(rows: DataFrame, folder: str) -> DataFrame:
    """(context, kind) of the contexts that nearly always lead to identifiers of one kind.

    Seeds induce the patterns: words that stand before ``LEAST_SEEDS`` or more
    different seeds of a kind.  Patterns and the words after them form a graph.
    A pattern scores the share of its followers that are instances of its kind; from
    ``CONFIDENT`` on it is confident.  Seeds are instances, and so are words
    of which half or more occurrences follow confident patterns.  Instances found
    in this way can lift further patterns, until none is left to lift.  A
    pattern never counts in favour of its own words before it is confident,
    so it cannot lift itself.

    All scores come from counts per word or per pair of a pattern and an
    instance, so no table here has a row for every word of the corpus.
    """
    seeds = (rows.where(F.size("seeds") > 0).select(F.explode(seed_contexts(F.col("text"))).alias("s"))
             .select("s.*").where("context IS NOT NULL").groupBy("context", "kind", "seed").agg(F.count("*").alias("n")))
    patterns = stored(seeds.groupBy("context", "kind").agg(F.count("*").alias("seeds"), F.sum("n").alias("hits"))
                      .where(F.col("seeds") >= LEAST_SEEDS).select("context", "kind", "hits"), f"{folder}/patterns")
    confident = patterns.select("context", "kind").limit(0)
    if patterns.isEmpty():
        return confident
    followers = _bigrams(rows).groupBy("context").agg(F.count("*").alias("followers"))
    scored = patterns.join(followers, "context")
    new = stored(scored.where(F.col("hits") >= CONFIDENT * F.col("followers")), f"{folder}/confident-0")
    if new.isEmpty():
        return confident
    scored = stored(scored, f"{folder}/scored")
    occurrences = stored(_bigrams(rows).groupBy("word").agg(F.count("*").alias("n")), f"{folder}/occurrences")
    step = 0
    while not new.isEmpty():
        step += 1
        confident = stored(confident.unionByName(new.select("context", "kind")), f"{folder}/all-{step}")
        vouched = (_bigrams(rows).join(confident, "context").groupBy("word", "kind").agg(F.count("*").alias("vouched"))
                   .join(occurrences, "word").where("vouched < n AND 2 * vouched >= n").select("word", "kind"))
        instances = stored(vouched, f"{folder}/instances-{step}")
        rest = scored.join(confident, ["context", "kind"], "left_anti")
        more = _bigrams(rows).join(instances, "word").groupBy("context", "kind").agg(F.count("*").alias("more"))
        # Seeds among the instances are hits already: the sum may not exceed the followers.
        new = stored(rest.join(more, ["context", "kind"]).where(
            F.least(F.col("hits") + F.col("more"), "followers") >= CONFIDENT * F.col("followers")).select("context", "kind"),
            f"{folder}/confident-{step}")
    return confident


def discover(rows: DataFrame, contexts: DataFrame, folder: str) -> DataFrame:
    """(text_key, more): what follows ``contexts`` in each text and overlaps no seed."""
    hits = stored(rows.select("text_key", F.explode(F.array_distinct(_words(F.col("text")))).alias("context"))
                  .join(contexts, "context", "left_semi").select("text_key").distinct(), f"{folder}/hits")
    texts = stored(rows.join(hits, "text_key", "left_semi").groupBy("text_key")
                   .agg(F.first("text").alias("text"), F.first("seeds").alias("seeds")), f"{folder}/texts")
    # A one-element array names the words, so they are found once.
    words = F.transform(F.array(find_spans(F.col("text"), WORD_PATTERN)), lambda found: F.transform(
        found, lambda w, i: F.struct(w["start"].alias("start"), (w["start"] + F.length(w["found"])).alias("end"),
                                     F.lower(F.get(found, i - 1)["found"]).alias("context"))))
    after = (texts.select("text_key", F.explode(F.element_at(words, 1)).alias("w")).select("text_key", "w.*")
             .join(contexts, "context").select("text_key", "start", "end", "kind", F.lit(False).alias("seed")))
    seeds = (texts.select("text_key", F.explode("seeds").alias("s"))
             .select("text_key", "s.start", "s.end", "s.kind", F.lit(True).alias("seed")))
    # Sweeping over a text from both sides finds overlaps without comparing all pairs.
    forth = Window.partitionBy("text_key").orderBy("start", F.desc("seed")).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("text_key").orderBy(F.desc("start"), F.desc("seed")).rowsBetween(Window.unboundedPreceding, 0)
    swept = (after.unionByName(seeds).withColumn("seed_end", F.max(F.when(F.col("seed"), F.col("end"))).over(forth))
             .withColumn("seed_start", F.min(F.when(F.col("seed"), F.col("start"))).over(back)))
    free = (F.coalesce("seed_end", F.lit(0)) <= F.col("start")) & (F.coalesce("seed_start", F.col("end")) >= F.col("end"))
    return stored(swept.where(~F.col("seed") & free).groupBy("text_key")
                  .agg(F.collect_set(F.struct("kind", "start", "end")).alias("more")), f"{folder}/discovered")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    Patterns find the seeds: email and IP addresses, card and phone numbers.
    The words before seeds are lexical contexts; those that lead to one kind
    of identifier nearly everywhere mark every other word after them as an
    identifier of that kind.

    Reads doc_id and text.  Returns one row per input row: doc_id, ``seeds``
    and ``spans`` (seeds and discovered ones), both
    array<struct<kind, start, end>> in order of kind (email, ip, card, phone)
    and start; offsets are code points, ends exclusive.  Null and empty texts
    have no spans.
    """
    folder = scratch(docs.sparkSession, "personal")
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", F.md5(text.cast("binary")).alias("text_key"), text.alias("text"),
                              seed_spans(text).alias("seeds")), f"{folder}/rows")
    contexts = confident_contexts(rows, folder)
    if contexts.isEmpty():
        return rows.select("doc_id", "seeds", F.col("seeds").alias("spans"))
    order = lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("no"),
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    ordered = F.transform(F.array_sort(F.transform(F.concat("seeds", "more"), order)),
                          lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(discover(rows, contexts, folder), "text_key", "left").select(
        "doc_id", "seeds", F.when(F.col("more").isNull(), F.col("seeds")).otherwise(ordered).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
