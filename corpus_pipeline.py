"""Convert raw documents to token IDs: clean, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder, and all but the
last preserve their input columns. Each stage first releases the resources of finished jobs, so
peak usage is that of the largest stage rather than the sum of all stages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from clicksieve.llm import bpe
from clicksieve.llm.decontamination import drop_contaminated
from clicksieve.llm.frames import columns_except, text_or_empty
from clicksieve.llm.memory import release_finished_jobs
from clicksieve.llm.near_duplicates import drop_near_duplicates
from clicksieve.llm.quality_rules import evaluate_quality
from clicksieve.llm.queries import VOCABULARY_FILE, read_table
from clicksieve.llm.secret_scan import redact_secrets
from clicksieve.storage.folders import materialize, get_shared_folder, working_space


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    release_finished_jobs(spark)
    valid_docs = evaluate_quality(_wrap_rows(docs)).filter("kept")
    return _unwrap_with_text(docs, valid_docs, col("clean_text"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates using five-word shingles, keeping each group's smallest ID."""
    release_finished_jobs(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    release_finished_jobs(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped, and null text stays null."""
    release_finished_jobs(spark)
    return _unwrap_with_text(docs, redact_secrets(_wrap_rows(docs)), col("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs (empty for null text) and whether they decode to the text."""
    release_finished_jobs(spark)
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    decoded = bpe.decode(col("ids"), vocabulary)
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        col("ids").alias("token_ids"),
        size("ids").cast("long").alias("n_tokens"),
        (decoded == text_or_empty().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized in the shared folder. Only the final output is retained.
    """
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    output_folder = get_shared_folder(spark)
    with working_space(spark):
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name, output_folder)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack all columns into a ``row`` struct so results can't overwrite them."""
    return docs.select("text", struct("*").alias("row"))


def _unwrap_with_text(docs: DataFrame, wrapped: DataFrame, text: Column) -> DataFrame:
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return wrapped.select(row.alias("row")).select(
        *columns_except(docs, [], inside="row")
    )
