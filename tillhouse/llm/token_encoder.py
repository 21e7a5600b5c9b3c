"""Encode text as token ids with the ``tokenizers`` library."""

import re
import string
from array import array
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.word_cache import WordCache, cache_per_worker
from tillhouse.sources.files import Location

# Latin-1 letters, optionally followed by ASCII punctuation.
_SIMPLE_WORD_PATTERN = re.compile(
    f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{re.escape(string.punctuation)}]*)"
)


class TokenEncoder:
    """Tokenizes documents and appends an EOS token. Executors need no access to the tokenizer file.

    Set ``by_word`` for a tokenizer that lowercases, drops whitespace, and splits on whitespace and
    between letters and punctuation. Text is then encoded word by word, and each worker caches the
    token ids of each word.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ):
        spec = Location(spark, path).read_text()
        max_token_id = max(end_id, *Tokenizer.from_str(spec).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._end = array(self.id_type.char, [end_id]).tobytes()
        self._packer = cache_per_worker(
            spark, partial(_packer, spec, self.id_type.char, by_word)
        )

    def encode(self, text: bytes) -> np.ndarray:
        """Return the token ids of UTF-8 text, followed by the EOS token id."""
        ids = np.frombuffer(self._packer()(text) + self._end, self.id_type.char)
        return ids.astype(self.id_type, copy=False)


def _packer(spec: str, type_code: str, by_word: bool) -> Callable[[bytes], bytes]:
    """Build a function that encodes text as token ids packed in native byte order."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: bytes) -> bytes:
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array(type_code, encoding.ids).tobytes()

    if not by_word:
        return encode_text
    tokenize = tokenizer.model.tokenize
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    alphabet = filter(_SIMPLE_WORD_PATTERN.fullmatch, map(chr, range(256)))
    translation_table = {ord(letter): pre_tokenize(letter)[0][0] for letter in alphabet}

    def encode_word(word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (word_match := _SIMPLE_WORD_PATTERN.fullmatch(text)):
            return encode_text(word)
        if (letters := word_match[1].lower()) != text:
            return encode_cached(letters.encode()) + encode_cached(
                word_match[2].encode()
            )
        # Fast path: this word needs no normalisation or splitting, which dominate per-word cost.
        tokens = tokenize(text if text.isascii() else text.translate(translation_table))
        return array(type_code, [token.id for token in tokens]).tobytes()

    encode_cached = WordCache(encode_word).__getitem__
    return lambda text: b"".join(map(encode_cached, text.split()))
