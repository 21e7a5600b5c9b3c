"""Byte-level BPE encoding and decoding, from a tokenizer file in the ``tokenizers`` JSON format.

Words are merged using two flat lists: token boundaries, and the merge rank of each adjacent pair.
Each step scans for the lowest rank, deletes that boundary and updates only the two neighboring
ranks. For short words this is faster than a linked structure, but it takes quadratic time, so the
rare long words use a heap to apply the same merges.
"""

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import unpack_id_lists, iter_text_chunks
from tillhouse.llm.columns import or_empty
from tillhouse.llm.word_cache import WordCache, cache_per_worker
from tillhouse.runtime import register_package_by_value
from tillhouse.sources.files import Location

Ranks = dict[bytes, int]

# Byte-level pre-tokenization pattern. Merges never cross the word boundaries it produces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHORT_WORD_BYTES = 128
# A space before non-whitespace always starts a word, and matches much faster than SPLIT_PATTERN.
_SAFE_SPLIT_PATTERN = re.compile(r" (?=\S)")
_NO_MERGE = 2**30 - 1


@dataclass(frozen=True)
class Vocabulary:
    """Token IDs and merge ranks keyed by token bytes, plus special token IDs.

    In a trained vocabulary each merged token comes from one pair, so its bytes identify the merge.
    """

    ids: dict[bytes, int]
    ranks: Ranks
    special: dict[str, int]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a plain byte-level BPE tokenizer. Executors do not need access to the file."""
        spec = json.loads(Location(spark, path).read_text())
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("use_regex") and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if model["type"] != "BPE" or spec["normalizer"] or not is_plain:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        char_to_byte = _build_byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(char_to_byte).encode("latin-1")

        merged_tokens = ("".join(pair).replace(" ", "") for pair in model["merges"])
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            {to_bytes(token): rank for rank, token in enumerate(merged_tokens)},
            {token["content"]: token["id"] for token in spec["added_tokens"]},
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, without a shuffle.

    Null or empty text yields an empty array. Special tokens in the text map to their IDs, and rank
    ties merge leftmost first. All rows are kept, including duplicates; empty input yields no rows.
    """
    register_package_by_value()
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_build_encoder, vocabulary)
    )

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(get_encoder(), iter_text_chunks(batches))

    # Mark the UDF nondeterministic so Spark does not inline it into every expression using the IDs.
    return docs.withColumn("ids", encode_udf.asNondeterministic()(or_empty("text")))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null and unknown IDs are skipped, invalid UTF-8 becomes U+FFFD, and a null array yields null.
    """
    register_package_by_value()

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_build_decoder(vocabulary), batches)

    return df.withColumn("decoded", decode_udf(col("ids").cast("array<int>")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF to avoid sending the IDs back to Python."""
    register_package_by_value()
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_build_encoder, vocabulary)
    )

    @arrow_udf("struct<ids array<int>, decoded string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_batch = _build_decoder(vocabulary)
        for ids in map(get_encoder(), iter_text_chunks(batches)):
            yield pa.StructArray.from_arrays(
                [ids, decode_batch(ids)], ["ids", "decoded"]
            )

    result = docs.withColumn("ids", round_trip_udf(or_empty("text")))
    return result.withColumns({name: col("ids")[name] for name in ("ids", "decoded")})


def merge_short_word(word: bytes, ranks: Ranks) -> list[bytes]:
    """Apply all BPE merges to a word and return its tokens."""
    get_rank, size = ranks.get, len(word)
    bounds = list(range(size + 1))
    pair_ranks = [get_rank(word[i : i + 2], _NO_MERGE) for i in range(size - 1)] + [
        _NO_MERGE
    ]
    while (min_rank := min(pair_ranks)) != _NO_MERGE:
        i = pair_ranks.index(min_rank)
        del bounds[i + 1], pair_ranks[i]
        end = bounds[i + 1]
        if i:
            pair_ranks[i - 1] = get_rank(word[bounds[i - 1] : end], _NO_MERGE)
        if end < size:
            pair_ranks[i] = get_rank(word[bounds[i] : bounds[i + 2]], _NO_MERGE)
    return [word[start:end] for start, end in pairwise(bounds)]


def merge_long_word(word: bytes, ranks: Ranks) -> list[bytes]:
    """Apply the same merges as ``merge_short_word`` in O(n log n) time, using a heap."""
    size = len(word)
    next_bound = array("q", range(1, size + 1))
    prev_bound = array("q", range(-1, size))
    heap = []

    def get_pair_rank(start: int) -> int | None:
        middle = next_bound[start]
        return (
            ranks.get(word[start : next_bound[middle]])
            if start < middle < size
            else None
        )

    def push_pair(start: int) -> None:
        if start >= 0 and (rank := get_pair_rank(start)) is not None:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_pair(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if get_pair_rank(start) == rank:
            middle = next_bound[start]
            end = next_bound[middle]
            next_bound[start], next_bound[middle], prev_bound[end] = end, middle, start
            push_pair(prev_bound[start])
            push_pair(start)
    return [word[start:end] for start, end in enumerate(next_bound) if start < end]


def _build_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts to token IDs, caching the result for each word."""
    get_token_id = vocabulary.ids.__getitem__
    ranks = vocabulary.ranks
    special_tokens = sorted(vocabulary.special, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
    )
    find_words = regex.compile(SPLIT_PATTERN).findall

    def pre_tokenize(text: str) -> list[str]:
        if text.isprintable() or "Cn" not in map(unicodedata.category, set(text)):
            return find_words(text)
        # Regex engines disagree on which new Unicode characters are letters, so defer to ByteLevel.
        spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in spans]

    def encode_word(word: str) -> bytes:
        word_bytes = word.encode()
        merge = (
            merge_short_word if len(word_bytes) <= SHORT_WORD_BYTES else merge_long_word
        )
        return array("i", [*map(get_token_id, merge(word_bytes, ranks))]).tobytes()

    def encode_with_prefix_space(segment: str) -> bytes:
        if segment.isalpha():
            return encode_word(f" {segment}")
        first, *rest = pre_tokenize(f" {segment}")
        first_ids = get_segment_ids(first[1:]) if rest else encode_word(first)
        return first_ids + b"".join(map(get_word_ids, rest))

    get_segment_ids = WordCache(encode_with_prefix_space).__getitem__
    get_word_ids = WordCache(encode_word, capacity=100_000).__getitem__

    def encode_text(text: str) -> bytes:
        packed = []
        for i, part in enumerate(special_pattern.split(text)):
            if i % 2:
                packed.append(array("i", [vocabulary.special[part]]).tobytes())
            else:
                prefix, *segments = _SAFE_SPLIT_PATTERN.split(part)
                packed += map(get_word_ids, pre_tokenize(prefix))
                packed += map(get_segment_ids, segments)
        return b"".join(packed)

    return lambda texts: unpack_id_lists(map(encode_text, texts.to_pylist()))


def _build_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    id_to_bytes = {token_id: token for token, token_id in vocabulary.ids.items()}
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in vocabulary.special.items()
    }
    unknown_id = max(id_to_bytes) + 1
    lookup = pa.array(
        [id_to_bytes.get(i, b"") for i in range(unknown_id + 1)], pa.binary()
    )

    def decode_batch(batch: pa.ListArray) -> pa.Array:
        ids = (
            pc.fill_null(batch.values, unknown_id)
            .to_numpy()
            .view("uint32")
            .clip(max=unknown_id)
        )
        tokens = pa.ListArray.from_arrays(
            batch.offsets, lookup.take(ids), mask=batch.is_null()
        )
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [raw and raw.decode(errors="replace") for raw in joined], pa.string()
        )

    return decode_batch


def _build_byte_alphabet() -> dict[int, int]:
    """Map placeholders (U+0100 upward) back to bytes. Visible Latin-1 bytes are stored as is."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {256 + i: byte for i, byte in enumerate(escaped_bytes)}
