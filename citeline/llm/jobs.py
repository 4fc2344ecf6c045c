"""The corpus operators applied to a folder of tables, with production settings.

Every job takes (spark, data_dir) and reads whole tables.  The jobs that check
or publish results reduce texts and token ids to SHA-256 digests, which are
small to keep and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeline.llm import byte_bpe, digests, mixing, personal_data, simhash, substrings, toxicity, url_rules
from citeline.llm import lexical_search, perspectives, repetition, vector_search
from citeline.llm.common import free_name, scratch, stored
from citeline.sources.tables import read_table

TOXIC_FROM = 0.3
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
MOST_REPEATS = 2
URL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)"""


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column), 256)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four bits apart."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, max_distance=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    cut = substrings.remove_repeated_passages(read_table(spark, data_dir, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    learned = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.train_toxicity(docs, learned)


def held_out(doc_id: Column) -> Column:
    """Documents kept for measuring accuracy: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, once with every participant as the assistant."""
    return perspectives.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def _new_index(spark: SparkSession, docs: DataFrame) -> digests.DigestIndex:
    location = scratch(spark, "digest-index")
    return digests.DigestIndex(spark, "text_digests_" + location.rsplit("-", 1)[1], location, docs.count())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group with equal texts, starting from an empty index."""
    docs = read_table(spark, data_dir, "documents")
    return digests.label_copies(docs, _new_index(spark, docs))


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    ranks = byte_bpe.read_ranks(rank_file or byte_bpe.default_rank_file())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [personal_data.count_kind(F.col("seeds"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(F.col("seeds")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return vector_search.top_matches(read_table(spark, data_dir, "embeddings"), k=10, factor=1024, every=100)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the repetition rules measure in every document, and whether they keep it."""
    return repetition.measure_repetition(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    index = stored(lexical_search.build_index(read_table(spark, data_dir, "documents")), f"{scratch(spark, 'text-index')}/lists")
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k=20)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that the toxicity model rejects."""
    score = free_name(docs, "score")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir), score)
    return scored.where(F.col(score) < TOXIC_FROM).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group with equal texts."""
    return digests.keep_first_copies(docs, _new_index(spark, docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group; ``docs`` holds no exact copies."""
    kept = simhash.near_duplicates(docs, shingle=4, max_distance=4).where("kept")
    own = free_name(docs, "hash")
    keyed = docs.withColumn(own, F.xxhash64("text"))
    same = (keyed[own] == kept["text_hash"]) & keyed["doc_id"].eqNullSafe(kept["doc_id"])
    return keyed.join(kept, same, "left_semi").drop(own)


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix; those taken twice appear twice."""
    return mixing.write_mix(docs, mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in place of its text, with their number.

    ``ids`` holds four little-endian bytes per token.  Earlier columns called
    ``ids`` or ``n_tokens`` are replaced.
    """
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    coded = byte_bpe.encode_texts(docs, ranks)
    return coded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))
