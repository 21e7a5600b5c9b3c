"""Tests for toxicity scoring. The obfuscated and invented insults are synthetic test data."""

import random

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    documents,
    prose,
    text,
    with_conflicting_columns,
)
from tests.support import create_df, get_query_plan, collect_rows
from tillhouse.llm import toxicity
from tillhouse.llm.queries import is_held_out


def test_matches_obfuscated_terms_and_ignores_benign_uses(spark):
    expected = {
        "you IDIOTS!!": ["idiot*"],
        "1d10t, $cum### and m0r0n": ["idiot*", "moron*", "scum"],
        "what a 1oser, id!ot": ["idiot*", "loser"],
        "\u0455\u0441um ｍｏｒｏｎ tr\u200bash": ["moron*", "scum", "trash"],
        "ki11 yourself, go to he1l, 1mbeci1e": [
            "go to hell",
            "imbecile*",
            "kill yourself",
        ],
        "go to heii, ldlot": [],
        "shut\n  up": ["shut up"],
        "Keep it shut. Up next: news": [],
        "You are trash! Can you go?": ["trash"],
        "the trash can, a clown-fish, garbage collection": [],
        "trash can trash": ["trash"],
        "oxymoron closer scumble 1053": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    scored_df = toxicity.score_toxicity(documents(spark, enumerate(expected)))
    rows = collect_rows(scored_df, "text", "terms", "score")
    assert {body: terms for body, terms, _ in rows} == expected
    assert all(
        0 < score <= 1 and (score >= 0.7) == bool(terms) for _, terms, score in rows
    )


def test_distinguishes_terms_differing_only_in_i_and_l(spark):
    lexicon = toxicity.Lexicon({"gril": 8.0, "grli": 8.0, "ill": 8.0})
    expected = {
        "gril gr1l": ["gril"],
        "grl1": ["grli"],
        "grii grll 111": [],
        "1ll": ["ill"],
    }
    scored_df = toxicity.score_toxicity(documents(spark, enumerate(expected)), lexicon)
    assert dict(collect_rows(scored_df, "text", "terms")) == expected


def test_sentence_punctuation_does_not_affect_score(spark):
    docs_df = documents(spark, enumerate(["jerk a b c d", "jerk. a! b? c. d"]))
    assert len(set(collect_rows(toxicity.score_toxicity(docs_df), "score"))) == 1


def test_score_is_length_normalized_and_covers_full_text(spark):
    non_toxic_rows = [
        (1, f"{text(1, 5000)} idiot moron"),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    toxic_rows = [
        (3, f"{text(1, 50)} idiot moron"),
        (4, text(1, 100_000) + " idiot" * 2000),
    ]
    filtered_df = toxicity.drop_toxic(documents(spark, non_toxic_rows + toxic_rows))
    assert collect_rows(filtered_df) == collect_rows(documents(spark, non_toxic_rows))
    assert get_query_plan(filtered_df).count("scored(") == 1


def test_fitted_lexicon_generalizes_to_held_out_documents(spark):
    rng = random.Random(1)
    insults = ["grux", "gruxig", "plonk", "snarfle", "snarfen", "wibt"]
    rows, labels = [], []
    for doc_id in range(1200):
        words = prose(doc_id, rng.randint(30, 400))
        is_toxic = doc_id % 8 == 0
        words += rng.choices(insults, k=is_toxic * max(2, len(words) // 50))
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    docs_df = documents(spark, rows + rows[:1] * 50)
    labels_df = create_df(spark, TABLE_SCHEMAS["labels"], labels)
    noisy_labels_df = create_df(
        spark, TABLE_SCHEMAS["labels"], [(None, 1), (5, None), (0, 0), (9999, 1)]
    )

    train_labels_df = with_conflicting_columns(
        labels_df.filter(~is_held_out()).union(noisy_labels_df)
    )
    lexicon = toxicity.fit_lexicon(docs_df, train_labels_df, max_examples=600)

    held_out_df = toxicity.score_toxicity(docs_df.filter(is_held_out()), lexicon).join(
        labels_df, "doc_id"
    )
    outcomes = collect_rows(
        held_out_df, "toxic", held_out_df.score >= toxicity.THRESHOLD
    )
    assert sum(label != predicted for label, predicted in outcomes) <= 0.01 * len(
        outcomes
    )
    assert lexicon.weights["idiot*"] == toxicity.STARTER_LEXICON.weights["idiot*"]


def test_single_class_labels_return_starter_lexicon(spark):
    labels_df = create_df(spark, TABLE_SCHEMAS["labels"], [(1, 1)])
    assert (
        toxicity.fit_lexicon(documents(spark, [(1, "a")]), labels_df)
        is toxicity.STARTER_LEXICON
    )
