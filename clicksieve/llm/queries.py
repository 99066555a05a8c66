"""Queries that apply each operator to a full corpus table using production settings.

The corpus directory contains ``documents`` ``(doc_id, text, ...)``, ``labels``
``(doc_id, quality)``, ``benchmark`` ``(item_id, text)`` and ``pages`` ``(page_id, url, html)``,
each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    to_json,
    transform,
)

from clicksieve.functions.columns import let
from clicksieve.llm import bpe
from clicksieve.llm.decontamination import find_contamination
from clicksieve.llm.frames import text_or_empty
from clicksieve.llm.html_extraction import extract_main_text
from clicksieve.llm.lm_scoring import score_corpus
from clicksieve.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from clicksieve.llm.quality_classifier import fit_classifier, score_quality
from clicksieve.llm.quality_rules import RULES, evaluate_quality
from clicksieve.llm.secret_scan import SCAN_RULES, find_secrets
from clicksieve.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from clicksieve.llm.surrogates import replace_personal_data

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16
MIN_QUALITY_SCORE = 0.3

SURROGATE_KEY_SETTING = "spark.clicksieve.surrogates.secret"
_DEMO_KEY = "for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text metrics, line-cleaning statistics and quality flags for each document."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(f"n_{rule}_lines" for rule in RULES),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with 20% of the ids held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    scored_docs = score_quality(docs, fit_classifier(docs, labels.filter(~is_held_out)))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("matches.lcs_share"), lit(0.0)).alias("lcs_share"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return score_corpus(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``; count and hash the strong matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    strong_kinds = [rule.kind for rule in SCAN_RULES if rule.strong]
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    ids_json = to_json("ids").cast("binary")
    ids_csv = let(
        ids_json, lambda json_array: substring(json_array, 2, length(json_array) - 2)
    )
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2(bpe.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with two regions, and its shard after adding a third."""
    sharded_docs = assign_shards(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
            lit("key").alias("law"),
        ),
        build_uniform_layout(SHARDS),
    )
    return sharded_docs.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), build_uniform_layout(SHARDS + 1))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogate values.

    The key is read from the Spark config entry named by ``SURROGATE_KEY_SETTING``. If unset, a
    public demo key is used, which lets anyone verify a guess at a surrogate's original value.
    """
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY).encode()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_replaced = size("replacements").cast("long").alias("n_replaced")
    return replace_personal_data(docs, secret_key).select("doc_id", "text", n_replaced)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))
