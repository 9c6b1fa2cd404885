"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import lengths_to_offsets, row_sums, spans
from tillhouse.llm.batches import as_strings
from tillhouse.llm.words import split_words

# Each worker caches token ids for this many short words. Frequent words appear early, so nothing is evicted.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32

_ENCODE_BATCH_SIZE = 256


@lru_cache(maxsize=1)
def _load(path: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """Return this worker's tokenizer and its cache of token ids by word."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
        ):
            yield np.array(encoding.ids, np.uint32).tobytes()


def _flatten_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(encoded), np.uint32),
        np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4,
    )


@dataclass(frozen=True)
class TextEncoder:
    """Tokenizer that appends ``end_id`` to each document. Every worker must be able to read the file at ``path``.

    Set ``by_word`` only if the tokenizer splits on whitespace and discards it. A text's ids are then its words'
    ids concatenated, so each distinct word needs encoding only once. This is several times faster, with the same output.
    """

    path: str
    end_id: int
    by_word: bool = False

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer, word_cache = _load(self.path)
        words = split_words(texts)
        encoded = list(map(word_cache.get, words.distinct))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        uncached_words = [
            words.distinct[index].decode(errors="replace") for index in cache_misses
        ]
        for index, ids in zip(cache_misses, _encode_texts(tokenizer, uncached_words)):
            encoded[index] = ids
        cacheable = (
            index
            for index in cache_misses
            if len(words.distinct[index]) <= _MAX_CACHED_WORD_BYTES
        )
        for index in islice(cacheable, _MAX_CACHED_WORDS - len(word_cache)):
            word_cache[words.distinct[index]] = encoded[index]
        ids, lengths = _flatten_token_ids(encoded)
        starts = lengths_to_offsets(lengths)[words.indices]
        lengths = lengths[words.indices]
        return ids[spans(starts, lengths)], row_sums(lengths, words.counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, untruncated token ids and the token count per text, including ``end_id``."""
        if self.by_word:
            ids, lengths = self._encode_words(texts)
        else:
            ids, lengths = _flatten_token_ids(
                list(_encode_texts(_load(self.path)[0], as_strings(texts)))
            )
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1
