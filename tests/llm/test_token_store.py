from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text
from tests.support import create_df, collect_rows
from tillhouse.llm import perfect_hash
from tillhouse.llm.queries import get_tokenizer_path
from tillhouse.llm.token_encoder import TokenEncoder
from tillhouse.llm.token_store import TokenStore, write_token_store

TRICKY = [
    "It's ΟΔΟΣ 'S a\u0301 \u0301e <|endoftext|>x<|startoftext|> 12.5\u3000!? ",
    "<|ENDOFTEXT|> Word, word. word., WORD.. .word ' s § a§b §§ \u00a0 \x1c",
    " ".join(f"a{chr(code)}b A{chr(code)} a{chr(code)}'" for code in range(1, 0x180)),
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name).removeprefix("file://"))


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 1000, 100_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(2**64, size=n_keys, dtype=np.uint64)
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.compute_buckets(keys, n_keys)]
    assert sorted(perfect_hash.compute_slots(keys, pilots, n_keys)) == list(
        range(n_keys)
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        perfect_hash.find_pilots(np.array([5, 5], np.uint64))


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"),
    [("word_bpe_49k.json", 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_documents_are_retrievable_by_key_and_stored_in_id_order(
    spark, tmp_path, as_on_a_cluster, name, end_id, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY,
        text(0, 200_000),
        *(text(n, n) for n in range(200)),
    ]
    keys = [-(2**63), *range(0, 7 * (len(texts) - 2), 7), 2**63 - 1]
    encodings = load_reference_tokenizer(name).encode_batch(
        [body or "" for body in texts], add_special_tokens=False
    )
    expected_ids = [[*encoding.ids, end_id] for encoding in encodings]
    encoder = TokenEncoder(spark, get_tokenizer_path(name), end_id, by_word)
    folder = tmp_path / "a store"

    write_token_store(
        documents(spark, [*zip(keys, texts)][::-1]), f"file:{folder}", encoder, 50
    )
    store = TokenStore(spark, str(folder))

    stored_rows = collect_rows(store.lookup(store.keys()), "doc_id", "start", "ids")
    assert stored_rows == list(
        zip(keys, accumulate(map(len, expected_ids), initial=0), expected_ids)
    )
    shards = [
        np.fromfile(path, store.id_type) for path in sorted(folder.glob("shard-*.bin"))
    ]
    assert len(shards) > 3 and np.array_equal(
        np.concatenate(shards), np.concatenate(expected_ids)
    )
    assert [store.get(key).tolist() for key in keys] == expected_ids
    assert [store.get(missing_key) for missing_key in range(1, 700, 7)] == [None] * 100
    lookup_keys_df = create_df(
        spark, "doc_id int, copy int", [(7, 0), (7, 0), (8, 0), (7, 1)]
    )
    assert collect_rows(store.lookup(lookup_keys_df), "doc_id") == [(7,), (7,)]


def test_duplicate_and_null_ids_are_all_stored(spark, tmp_path, as_on_a_cluster):
    rows = [(5, "same")] * 30 + [
        (5, "other"),
        (None, "last"),
        (None, "last"),
        (0, "first"),
    ]
    encoder = TokenEncoder(
        spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )
    store = write_token_store(
        documents(spark, rows), str(tmp_path), encoder, keys_per_part=1
    )

    stored_rows = collect_rows(
        store.lookup(store.keys()), "start", "doc_id", "copy", "ids"
    )
    expected_keys = [(0, 0), *((5, copy) for copy in range(31)), (None, 0), (None, 1)]
    assert [row[1:3] for row in stored_rows] == expected_keys
    assert sorted(Counter(tuple(row[3]) for row in stored_rows).values()) == [
        1,
        1,
        2,
        30,
    ]
    assert store.get(None, copy=1).tolist() == stored_rows[-1][3]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), str(tmp_path), encoder)

    max(tmp_path.glob("shard-*.bin")).write_bytes(b"")
    with pytest.raises(OSError):
        store.get(None, copy=1)
