"""Cache token ids by word, since a small set of words makes up much of a corpus."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

Made = TypeVar("Made")

_MAX_CACHED_WORD_LENGTH = 48


class WordCache(dict):
    """Cache of packed token ids for up to ``capacity`` short words, encoded on a cache miss."""

    def __init__(self, encode: Callable[..., bytes], capacity: int = 600_000):
        self._encode, self._capacity = encode, capacity

    def __missing__(self, word: str | bytes) -> bytes:
        ids = self._encode(word)
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return ids
        if len(self) >= self._capacity:
            # Frequent words tend to be inserted first, so evict the newest entries.
            for _ in range(self._capacity // 4 + 1):
                self.popitem()
        self[word] = ids
        return ids


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Wrap ``factory`` for use in tasks: each Python worker calls it once and caches the result."""
    # Each worker has its own copy of a broadcast variable, which persists across tasks.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Made:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
