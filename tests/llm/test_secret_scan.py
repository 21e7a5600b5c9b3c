"""Tests for secret detection and redaction. All keys and passwords are fake."""

import hashlib

import pytest
from pyspark.sql.functions import array, col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text
from tests.support import create_df, get_query_plan, collect_rows
from tillhouse.llm.secret_features import features
from tillhouse.llm.secret_scan import (
    MASK,
    Forest,
    redact_secrets,
    scan_secrets,
    train_forest,
)
from tillhouse.llm.starter_findings import FINDING_SCHEMA, generate_synthetic_findings

HEX = hashlib.sha1(b"made up").hexdigest()
PEM_BOUNDARY = "-----{} RSA PRIVATE KEY-----"
SECRETS = {
    'ba ko token = "{}" mi': HEX,
    'BA!! TOKEN = "{}"!! MI!!': HEX.upper(),
    "😀 export DB_PASSWORD={}\nnext": "qZ7w2!Rk9x",
    "mysql://root:{}@db.example/shop": "h8Kq2zLp0w",
    "found {} in a log": "AKIA" + HEX[:16].upper(),
    "Authorization: Bearer {}": "Zk3" + HEX[:30],
    "ba\n{}\nko": f"{PEM_BOUNDARY.format('BEGIN')}\n{HEX * 3}\n{HEX}==\n{PEM_BOUNDARY.format('END')}",
}
NON_SECRETS = [
    f"fixed in commit {HEX} today",
    f'"sha1": "{HEX}"',
    'api_key = "your-api-key-here"',
    'token = "xxxxxxxxxxxxxxxxxxxx"',
    "parcel 4845168114407329 from 10.20.30.40, ba.34@mail7.example.com",
    "call get_user_session_handler_v2 first",
    "zuzobakomananovarimi is a long word",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_synthetic_findings(spark))


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    held_out_df = generate_synthetic_findings(spark, count=1500, seed=1)
    features_col = features(*map(col, ("value", "before", "after", "path")))
    scored_df = held_out_df.withColumn("one", array(features_col)).withColumn(
        "votes", forest.scores("one")
    )
    assert scored_df.filter("(votes[0] >= 0.5) = is_secret").count() > 0.97 * 1500


def test_locates_and_redacts_only_secrets(spark, forest):
    clean_texts = [*NON_SECRETS, *EDGE_CASE_TEXTS]
    texts = [
        template.format(value) for template, value in SECRETS.items()
    ] + clean_texts
    docs_df = documents(spark, [*enumerate(texts)] * 2)

    scanned_df = scan_secrets(docs_df, forest)
    detected_secrets = [
        [body[f["start"] :][: f["length"]] for f in findings if f["is_secret"]]
        for _, body, findings in collect_rows(scanned_df, "doc_id", "text", "findings")[
            ::2
        ]
    ]
    assert detected_secrets == [[value] for value in SECRETS.values()] + [[]] * len(
        clean_texts
    )

    redacted_texts = [template.format(MASK) for template in SECRETS] + clean_texts
    expected_df = documents(spark, [*enumerate(redacted_texts)] * 2)
    assert collect_rows(redact_secrets(docs_df, forest)) == collect_rows(expected_df)
    assert not any(
        operator in get_query_plan(scanned_df)
        for operator in ("Python", "Exchange", "UDF")
    )


def test_finds_all_secrets_in_long_text_with_many_candidates(spark, forest):
    line = f'{text(1, 30)} token = "{HEX}"\n'
    ((findings,),) = collect_rows(
        scan_secrets(documents(spark, [(1, line * 5000)]), forest), "findings"
    )
    starts = [finding["start"] for finding in findings if finding["is_secret"]]
    assert starts == list(range(line.index(HEX), len(line) * 5000, len(line)))


def test_forest_learns_path_features_from_reviewed_findings(spark):
    labels_by_path = {"src/app.py": True, "tests/app.py": False, None: None}
    reviewed = [
        (HEX[n:], "key=", None, *pair)
        for n in range(20)
        for pair in labels_by_path.items()
    ]
    custom_forest = train_forest(create_df(spark, FINDING_SCHEMA, reviewed))
    docs_df = documents(
        spark, [(1, f"key={HEX}", None, path) for path in ("lib/a.py", "tests/b.py")]
    )
    assert collect_rows(redact_secrets(docs_df, custom_forest), "source", "text") == [
        ("lib/a.py", f"key={MASK}"),
        ("tests/b.py", f"key={HEX}"),
    ]
    with pytest.raises(ValueError, match="both"):
        train_forest(create_df(spark, FINDING_SCHEMA, reviewed[::3]))


def test_tied_vote_is_classified_as_secret(spark):
    redacted_df = redact_secrets(documents(spark, [(1, HEX)]), Forest(("0", "1")))
    assert collect_rows(redacted_df, "text") == [(MASK,)]
