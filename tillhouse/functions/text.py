"""Text normalization, blocking keys and edit distance for fuzzy name matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPO_BLOCKS = 48


def normalize_text(text: Column) -> Column:
    """Trim spaces, strip accents and convert to lowercase.

    Spark SQL has no function for Unicode decomposition, so non-ASCII text is passed to the ICU library
    that Spark bundles for collations.
    """
    trimmed = F.trim(text)
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), trimmed, F.lit(False)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.lower(
        F.when(has_non_ascii, F.regexp_replace(decomposed, r"\p{Mn}", "")).otherwise(
            trimmed
        )
    )


def typo_blocking_keys(text: Column) -> Column:
    """Return hashed blocking keys such that any two strings within edit distance 1 share at least one.

    The shorter string of a pair is split into blocks. The edit falls in one block, so both strings share the prefix
    before it and the suffix after it. Each string generates keys as both the shorter and the longer of a pair.
    Blocks are single characters for short strings and grow for long ones, which keeps the cost linear.
    """

    def keys_for_length(length: Column) -> Column:
        num_blocks = F.greatest(F.least(length, F.lit(_TYPO_BLOCKS)), F.lit(1))

        def key_for_block(block: Column) -> Column:
            start, end = (
                F.floor(i.cast("bigint") * length / num_blocks).cast("int")
                for i in (block, block + 1)
            )
            return F.xxhash64(
                length, block, F.left(text, start), F.right(text, length - end)
            )

        return F.transform(F.sequence(F.lit(0), num_blocks - 1), key_for_block)

    return F.concat(
        keys_for_length(F.length(text)), keys_for_length(F.length(text) - 1)
    )


def typo_distance(left: Column, right: Column) -> Column:
    """Return the edit distance if it is 0 or 1, otherwise -1.

    Spark's ``levenshtein`` takes quadratic time even with a threshold. A single edit leaves either the first or
    second half of a string unchanged, so matching halves are stripped until only a few characters remain.
    """

    def strip_common_half(pair: Column, _: Column) -> Column:
        half = F.shiftright(F.least(F.length(pair[0]), F.length(pair[1])), 1)
        suffixes, prefixes = (
            F.array(*[take(pair[i], F.length(pair[i]) - half) for i in (0, 1)])
            for take in (F.right, F.left)
        )
        same_prefix, same_suffix = (
            take(pair[0], half) == take(pair[1], half) for take in (F.left, F.right)
        )
        return F.when(same_prefix, suffixes).when(same_suffix, prefixes)

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.length(left) + 1)))
    distance = F.aggregate(
        steps,
        F.array(left, right),
        strip_common_half,
        lambda acc: F.levenshtein(acc[0], acc[1], 1),
    )
    return F.coalesce(distance, F.lit(-1))
