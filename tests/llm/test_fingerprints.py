import random

import numpy as np
import pytest

from tillhouse.llm.fingerprints import (
    FINGERPRINT_CELLS,
    SketchBatch,
    fingerprint_texts,
    paragraph_digests,
)


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def to_sorted_int64(digests):
    return sorted(np.array(list(digests), np.uint64).view(np.int64).tolist())


def compare_text_pairs(spark, pairs):
    rows = [(n, old, new, 0) for n, (old, new) in enumerate(pairs)]
    versions_df = spark.createDataFrame(
        rows, "n int, text string, new string, fingerprint int"
    )
    return sorted(fingerprint_texts(versions_df, versions={"changes": "new"}).collect())


def test_peeling_recovers_exact_set_differences(spark):
    rng = random.Random(1)
    pairs = [
        [make_paragraphs(rng.sample(range(80), rng.randint(1, 80))) for _ in range(2)]
        for _ in range(300)
    ]
    pairs.append(
        [make_paragraphs(range(40_000)), make_paragraphs(range(20_000, 60_000))]
    )
    for pair, row in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        old, new = (paragraph_digests(text.encode()) for text in pair)
        assert (row.changes.removed, row.changes.added) == (
            to_sorted_int64(old - new),
            to_sorted_int64(new - old),
        )
        assert row.changes.likeness == len(old & new) / len(old | new)


def test_sketch_size_scales_with_diff_size_not_text_length(spark):
    long_text = make_paragraphs(range(5000))
    small_diff, large_diff = compare_text_pairs(
        spark,
        [
            (long_text, make_paragraphs(range(1, 5001))),
            (long_text, make_paragraphs(range(500, 5500))),
        ],
    )
    assert small_diff.changes.cells == FINGERPRINT_CELLS
    assert 1000 < large_diff.changes.cells <= 4000


def test_recovers_small_diff_from_stored_fingerprints_alone(spark):
    small_diff, large_diff = compare_text_pairs(
        spark,
        [
            (make_paragraphs(range(900)), make_paragraphs(range(1, 901))),
            (make_paragraphs(range(900)), ""),
        ],
    )
    old_sketches = SketchBatch.parse([small_diff.fingerprint, large_diff.fingerprint])
    new_sketches = SketchBatch.parse(
        [small_diff.changes.fingerprint, large_diff.changes.fingerprint]
    )
    stalled, row_indices, digests, signs = (old_sketches - new_sketches).peel()
    assert stalled.tolist() == [False, True] and row_indices.tolist() == [0, 0]
    assert set(digests[signs > 0].tolist()) == paragraph_digests(b"Paragraph 0.")
    assert set(digests[signs < 0].tolist()) == paragraph_digests(b"Paragraph 900.")


def test_null_blank_and_equal_texts(spark):
    rows = compare_text_pairs(
        spark,
        [
            (None, ""),
            (" \n\n", None),
            ("a\nb", "b\r\n a\na"),
            ("a\nb", "a\nb"),
            (None, "a"),
        ],
    )
    assert [row.changes.likeness for row in rows] == [1, 1, 1, 1, 0]
    assert [row.fingerprint == row.changes.fingerprint for row in rows] == [
        True
    ] * 4 + [False]
    assert len({row.fingerprint for row in rows}) == 2
    assert compare_text_pairs(spark, []) == []


def test_rejects_cell_count_not_divisible_by_section_count():
    with pytest.raises(ValueError, match="multiple of 3"):
        SketchBatch.of([set()], 10)
