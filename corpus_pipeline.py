"""Pipeline that turns raw documents into a tokenized training mix.

Toxicity filtering runs before deduplication, so a near-duplicate group is never represented by a
document that is later filtered out. Secrets are redacted before mixing, which upsamples documents,
and only the final mix is tokenized. Every stage takes ``(spark, docs, folder)``, where ``folder``
contains the corpus tables, and all stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tillhouse.llm import bpe, jaccard, mixing, queries, secret_scan, toxicity
from tillhouse.llm.starter_findings import generate_synthetic_findings
from tillhouse.runtime import freeing_shuffles
from tillhouse.sources.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted to the labels. Null and empty texts are kept."""
    lexicon = toxicity.fit_lexicon(docs, queries.read_training_labels(spark, folder))
    return toxicity.drop_toxic(docs, lexicon)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    Documents match at 80% Jaccard similarity on five-word shingles. Texts with no words are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars``. Null texts stay null."""
    redacted_df = secret_scan.redact_secrets(
        docs, secret_scan.train_forest(generate_synthetic_findings(spark))
    )
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample whole documents per the mix plan, at most twice each. Drop texts with no words."""
    return mixing.resample_documents(docs, queries.plan_training_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize each row into ``ids`` (empty for null text) and flag whether they round-trip."""
    vocabulary = bpe.Vocabulary.read(
        spark, queries.get_tokenizer_path("byte_bpe_50k.json")
    )
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = (create_scratch_folder(spark, name) / "docs").path
        with scratch_scope(spark), freeing_shuffles(spark):
            result_df = stage(spark, docs, folder)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
