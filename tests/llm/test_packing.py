from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, write_documents_table
from tests.support import collect_sorted_rows, settings
from tillhouse.llm.packing import (
    BatchingConfig,
    optimal_boundaries,
    pack_batches,
    run_pack_batches,
)


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


def min_padded_tokens(histogram, max_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(max_buckets - 1, len(shorter_lengths))
    )
    return min(
        count_padded_tokens(histogram, [*boundaries, max_length])
        for boundaries in candidates
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, max_buckets):
    boundaries = optimal_boundaries(
        *np.array(sorted(histogram.items())).T, max_buckets
    ).tolist()
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= max_buckets
    assert count_padded_tokens(histogram, boundaries) == min_padded_tokens(
        histogram, max_buckets
    )


def test_breaks_ties_by_lower_boundary():
    assert optimal_boundaries(np.array([1, 2, 3]), np.array([1, 1, 1]), 2).tolist() == [
        1,
        3,
    ]


def test_batches_contain_every_token_once_within_token_budget(spark):
    rows = (
        [(n, 1 + n * n % 23) for n in range(300)]
        + [(7, 5)] * 200
        + [(None, 9), (500, None), (501, 0), (502, 1003)]
    )
    documents_df = spark.createDataFrame(
        [(*row, "x") for row in rows], "doc_id long, n_tokens int, bucket string"
    )
    config = BatchingConfig(max_length=20, token_budget=64, buckets=3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_rows = pack_batches(documents_df, "n_tokens", config).collect()
    assert Counter(packed_rows) == Counter(
        pack_batches(documents_df.repartition(3), "n_tokens", config).collect()
    )

    token_counts = Counter(
        (row.doc_id, row.token_start + n)
        for row in packed_rows
        for n in range(row.n_tokens)
    )
    assert token_counts == Counter(
        (doc_id, n) for doc_id, length in rows for n in range(length or 0)
    )
    assert sum(row.padded_length for row in packed_rows) == min_padded_tokens(
        Counter(row.n_tokens for row in packed_rows), 3
    )
    batches = defaultdict(list)
    for row in packed_rows:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (_, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 64
    assert sum(len(slots) < 64 // length for (_, length), slots in batches.items()) <= 3


def test_job_counts_words_plus_eos_token(spark, tmp_path):
    packed_df = run_pack_batches(
        spark, write_documents_table(tmp_path, [None, " a\tb ", generate_text(1, 5000)])
    )
    assert collect_sorted_rows(packed_df, "doc_id", "token_start", "n_tokens") == [
        (0, 0, 1),
        (1, 0, 3),
        (2, 0, 4096),
        (2, 4096, 905),
    ]
    assert run_pack_batches(spark, write_documents_table(tmp_path, [])).collect() == []


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="room"):
        BatchingConfig(max_length=100, token_budget=99)
