"""End-to-end tests for the queries and the pipeline. The token and toxic text are synthetic."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, replace_random_words, prose, text, write_corpus
from tests.support import assert_same_table, get_query_plan, collect_rows, run_sql
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.secret_scan import MASK
from tillhouse.sources.scratch import materialize

JVM_ONLY_QUERIES = [
    queries.quality_rules,
    queries.url_filter,
    queries.secret_scan,
    queries.license_scan,
]
PYTHON_WORKER_QUERIES = [
    queries.source_mix,
    queries.jaccard_join,
    queries.bpe_round_trip,
    queries.toxicity_scores,
    queries.embedding_dedup,
    queries.token_files,
    corpus_pipeline.run,
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(queries.get_tokenizer_path(name).removeprefix("file://"))


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + PYTHON_WORKER_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus(tmp_path))) == []


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plans_have_no_python_operators_or_cross_joins(
    spark, snapshot_folder, monkeypatch, query
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    plans.append(get_query_plan(query(spark, snapshot_folder("sf0.001"))))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_digests_match_reference_tokenizer(spark, tmp_path):
    body = "Crème brûlée, MIT License"
    folder = write_corpus(tmp_path, documents=[(2, body), (1, None)])

    def sha256(content):
        return hashlib.sha256(content.encode()).hexdigest()

    def crc32(ids):
        return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))

    ids = load_reference_tokenizer("byte_bpe_50k.json").encode(body).ids
    assert collect_rows(queries.bpe_round_trip(spark, folder)) == [
        (1, 0, sha256(""), sha256("")),
        (2, len(ids), sha256(",".join(map(str, ids))), sha256(body)),
    ]
    ids = [*load_reference_tokenizer("word_bpe_49k.json").encode(body).ids, 1]
    assert collect_rows(queries.token_files(spark, folder)) == [
        (1, 0, 1, crc32([1])),
        (2, 1, len(ids), crc32(ids)),
    ]
    assert collect_rows(queries.license_scan(spark, folder)) == [
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 4, 1, 2, 2, "mit", "mit", 1.0),
    ]


def test_jaccard_components_match_reference_sql(spark, snapshot_folder):
    folder = snapshot_folder("sf0.01")
    expected = run_sql(folder, queries_sql.JACCARD_JOIN, ["documents"])
    assert expected["doc_id"] != expected["component_id"]
    assert_same_table(queries.jaccard_join(spark, folder), expected)


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark, snapshot_folder):
    folder = snapshot_folder("sf0.1")
    held_out_df = queries.toxicity_scores(spark, folder).where("held_out")
    # Exclude low-quality documents, which can be labelled toxic without containing any toxic term.
    labels_df = queries.read_table(spark, folder, "labels").where("quality = 1")
    confusion_matrix = Counter(
        collect_rows(held_out_df.join(labels_df, "doc_id"), "toxic", "predicted")
    )
    assert (
        confusion_matrix[0, 1] + confusion_matrix[1, 0] < 0.05 * confusion_matrix[1, 1]
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    text_with_secret = (
        f'{text("leak", 60)} token = "{hashlib.sha1(b"made up").hexdigest()}"'
    )
    rows = [(n, text(n, 100), "en", "b") for n in range(10, 70)]
    rows += [
        (
            1,
            replace_random_words(prose("twin", 300), 0, 0)
            + " idiot moron scum idiot moron",
            "en",
            "a",
        ),
        (2, replace_random_words(prose("twin", 300), 1, 1), "en", "a"),
        (2, replace_random_words(prose("twin", 300), 1, 1), "en", "a"),
        (3, replace_random_words(prose("twin", 300), 1, 2), "en", "a"),
        (4, text_with_secret, None, "a"),
        (5, None, None, None),
        (6, "", "en", "a"),
        (None, text("no id", 20), "en", "a"),
        (7, "long" * 50_000, "en", "a"),
    ]
    folder = write_corpus(tmp_path, documents=rows)
    docs_df = input_df = documents(spark, rows)
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(
            [
                n
                for (n,) in collect_rows(
                    docs_df.where(~col("source").eqNullSafe("b")), "doc_id"
                )
            ]
        )
    assert doc_ids_by_stage == [
        [2, 2, 3, 4, 5, 6, 7, None],
        [2, 4, 5, 6, 7, None],
        [2, 4, 5, 6, 7, None],
        [2, 2, 4, 4, 7, 7, None, None],
    ]

    encoded_df = corpus_pipeline.run(spark, folder)
    assert collect_rows(encoded_df) == collect_rows(
        corpus_pipeline.encode(spark, docs_df, folder)
    )
    assert encoded_df.where("NOT round_trips").isEmpty()
    ids = encoded_df.where("doc_id = 4").first().ids
    assert (
        load_reference_tokenizer("byte_bpe_50k.json").decode(ids)
        == f'{text("leak", 60)} token = "{MASK}"'
    )


@pytest.mark.parametrize(
    "query", [queries.jaccard_join, queries.source_mix, queries.token_files]
)
def test_results_are_unchanged_after_executor_loss(
    spark, snapshot_folder, as_on_a_cluster, request, query
):
    baseline = collect_rows(query(spark, snapshot_folder("sf0.001")))
    losses = request.getfixturevalue("losses")
    assert collect_rows(query(spark, snapshot_folder("sf0.001"))) == baseline
    assert losses
