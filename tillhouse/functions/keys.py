"""Expressions over key columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(F.col(column).isNotNull() for column in columns)


def sort_key(order_by: Sequence[str]) -> Column:
    """Combine columns into one sort key. A single column is not wrapped in a struct, to allow hash aggregation."""
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def draw(seed: int, key: str) -> Column:
    """Hash the seed and row key to a uniform pseudorandom bigint that is stable across retries and partitioning."""
    return F.xxhash64(F.lit(seed).cast("bigint"), key)


def is_sampled(fraction: float, seed: int, key: str) -> Column:
    """Return a Bernoulli sampling predicate that is true for hashes in the lowest ``fraction`` of the hash range."""
    return F.shiftright(draw(seed, key), 11) < int(min(fraction, 1.0) * 2**53) - 2**52


def digest(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle instead of the columns. Null and empty strings hash differently."""
    values = F.array(*[F.col(column).cast("string") for column in columns])
    return F.unhex(F.sha2(F.to_json(values), 256))
