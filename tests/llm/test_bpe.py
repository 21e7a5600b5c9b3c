import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text
from tests.support import create_df, get_query_plan, collect_rows
from tillhouse.llm import bpe
from tillhouse.llm.queries import get_tokenizer_path
from tillhouse.llm.word_cache import WordCache


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary.read(spark, get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json").removeprefix("file://")
    )


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    fragments = [*" \t\n\r\x1c\x85\u00a0\u3000'sS1²é漢😀\u0301.!"]
    fragments += ["  ", "'ll", "the", "<|endoftext|>", "<|"]
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 129,
        "a" * 100_001,
        " " * 5000,
        text(1, 50_000).replace(" ", ""),
    ]
    texts += [text(2, 100_000), "a\u088f1\u0c5c!"]
    texts += ["".join(rng.choices(fragments, k=20)) for _ in range(500)]
    texts += ["a".join(map(chr, rng.choices(code_points, k=4))) for _ in range(500)]

    docs = documents(spark, [*enumerate(texts), *[(None, "x")] * 2])
    columns = ("ids", "decoded")
    rows = collect_rows(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary), "doc_id", *columns
    )
    assert rows == collect_rows(bpe.round_trip(docs, vocabulary), "doc_id", *columns)

    expected_texts = [doc_text or "" for doc_text in [*texts, "x", "x"]]
    assert [row[1] for row in rows] == [
        e.ids for e in library.encode_batch(expected_texts)
    ]
    assert [row[2] for row in rows] == expected_texts


def test_every_token_merges_to_itself_so_ranks_can_be_keyed_by_bytes(library):
    tokens = library.get_vocab(with_added_tokens=False)
    assert all(
        [part.value for part in library.model.tokenize(t)] == [t] for t in tokens
    )


def test_full_cache_retains_earliest_entries_and_returns_correct_values():
    cache = WordCache(str.encode, capacity=8)
    words = [*map(str, range(100)), "long" * 20]
    assert [cache[word].decode() for word in words * 2] == words * 2
    assert len(cache) <= 8 and words[0] in cache and words[-1] not in cache


def test_short_and_long_word_merges_are_equivalent(vocabulary):
    rng = random.Random(1)
    for _ in range(2000):
        alphabet = rng.choice([b"a", b"ab", b"etaoinshr", b"0.-"])
        word = bytes(rng.choices(alphabet, k=rng.randint(1, 40)))
        tokens = bpe.merge_short_word(word, vocabulary.ranks)
        assert (
            tokens == bpe.merge_long_word(word, vocabulary.ranks)
            and b"".join(tokens) == word
        )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, library):
    truncated_ids = library.encode("😀 漢").ids[1:-1]
    invalid_ids = [truncated_ids, [64, 99_999, -1, None, 65], [], None]
    ids_df = create_df(spark, "n int, ids array<int>", enumerate(invalid_ids))
    decoded = [
        doc_text
        for _, doc_text in collect_rows(bpe.decode(ids_df, vocabulary), "n", "decoded")
    ]
    assert decoded == [library.decode(truncated_ids), "ab", "", None]


def test_round_trip_encodes_once_without_shuffle(spark, vocabulary):
    plan = get_query_plan(
        bpe.decode(bpe.encode(documents(spark, [(1, "a")]), vocabulary), vocabulary)
    )
    assert plan.count("encoded(") == 1 and "Exchange" not in plan


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.read(spark, get_tokenizer_path("word_bpe_49k.json"))
