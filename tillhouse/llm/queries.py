"""Entry points that run each corpus operator on a folder of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Each query returns one summary
row per input row for auditing. Call the operators directly to get the texts, spans and files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    btrim,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from tillhouse.llm import bpe, mixing, toxicity, urls
from tillhouse.llm.embeddings import find_near_duplicate_vectors
from tillhouse.llm.jaccard import find_similarity_groups
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.secret_scan import scan_secrets, train_forest
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.starter_findings import generate_synthetic_findings
from tillhouse.llm.token_encoder import TokenEncoder
from tillhouse.llm.token_store import write_token_store
from tillhouse.runtime import apply_default_settings
from tillhouse.sources.scratch import create_scratch_folder

URL_RULES = (
    urls.UrlRule("block", "net"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(share=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return apply_default_settings(spark).read.parquet(f"{folder}/{table_name}.parquet")


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the local ``TOKENIZER_DIR``)."""
    return f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag the holdout set: the third of documents whose labels are reserved for evaluation."""
    return (crc32(col(id_col).cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    outliers = array_join("outliers", ",").alias("outliers")
    return evaluate_quality(docs).select(
        "doc_id", *metric_cols, "base_failed", "kept", outliers
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether each page is allowed using URL rules, falling back to host reputation."""
    pages = read_table(spark, folder, "pages")
    reputation = urls.compute_host_reputation(
        pages.select("url", urls.is_low_quality("html").alias("bad"))
    )
    classified = urls.classify_urls(
        pages.select("page_id", "url"), reputation, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, including repeats."""
    documents = plan_training_mix(read_table(spark, folder, "documents")).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's candidate secrets with their spans and random forest predictions."""
    docs = read_table(spark, folder, "documents")
    scanned = scan_secrets(docs, train_forest(generate_synthetic_findings(spark)))
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    return scanned.select(
        "doc_id",
        size("findings").cast("long").alias("n_candidates"),
        size(secrets).cast("long").alias("n_secrets"),
        "findings",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    docs = read_table(spark, folder, "documents")
    return find_similarity_groups(docs, Similarity(words=4, percent=85))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses from explicit mentions (base labels) and quoted notices."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").cast("long").alias("first_word"),
        array_max("places.word").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(spark, get_tokenizer_path("byte_bpe_50k.json"))
    return bpe.round_trip(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training labels only."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity.fit_lexicon(docs, read_training_labels(spark, folder))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors connected by cosine similarity >= 0.95 and pick one to keep per group."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a scratch token store, then read back and checksum each one's ids."""
    encoder = TokenEncoder(
        spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )
    docs = read_table(spark, folder, "documents")
    store = write_token_store(
        docs, create_scratch_folder(spark, "tokens").path, encoder
    )
    return store.lookup(store.keys(), packed=True).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
