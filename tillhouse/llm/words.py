"""Tokenize text into words on ASCII whitespace. Null text is treated as empty."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import row_sums
from tillhouse.llm.batches import as_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


class TokenizedWords(NamedTuple):
    """Flattened, dictionary-encoded words: ``indices`` point into ``distinct``, and ``counts`` is words per text."""

    counts: np.ndarray
    indices: np.ndarray
    distinct: list[bytes]

    def distinct_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.distinct), np.uint64, len(self.distinct)
        )


def split_words(texts: pa.Array) -> TokenizedWords:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = indices != encoded.dictionary.index("").as_py()
    counts = row_sums(is_word, tokens.value_lengths().to_numpy())
    return TokenizedWords(counts, indices[is_word], as_bytes(encoded.dictionary))


def split_lowercase_words(texts: pa.Array) -> TokenizedWords:
    """Lowercase ASCII letters and split into words. Non-ASCII characters are unchanged."""
    return split_words(pc.ascii_lower(texts))
