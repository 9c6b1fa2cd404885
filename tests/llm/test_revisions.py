"""Tests that check diffs between two synthetic snapshots against Python set differences."""

import random

from tests.llm.test_fingerprints import to_sorted_int64, make_paragraphs
from tests.support import settings
from tillhouse.llm.fingerprints import FINGERPRINT_CELLS, paragraph_digests
from tillhouse.llm.revisions import compare_snapshots


def changes(spark, old_rows, new_rows):
    schema = "doc_id long, text string, side int, stalled int"
    snapshots = [
        spark.createDataFrame([(*row, 0, 1) for row in rows], schema)
        for rows in (old_rows, new_rows)
    ]
    rows = compare_snapshots(*snapshots).collect()
    assert len(rows) == len({doc_id for doc_id, _ in [*old_rows, *new_rows]})
    return {row.doc_id: row for row in rows}


def test_recovers_small_and_large_diffs(spark):
    rng = random.Random(2)
    old_texts = {n: make_paragraphs(range(rng.randint(0, 60))) for n in range(120)} | {
        500: make_paragraphs(range(30_000))
    }
    new_texts = {
        n: make_paragraphs(range(2, rng.randint(0, 60))) for n in range(20, 140)
    } | {500: make_paragraphs(range(9000, 40_000))}
    changes_by_id = changes(spark, list(old_texts.items()), list(new_texts.items()))
    for doc_id, row in changes_by_id.items():
        before, after = (
            paragraph_digests(snapshot.get(doc_id, "").encode())
            for snapshot in (old_texts, new_texts)
        )
        assert (row.removed, row.added) == (
            to_sorted_int64(before - after),
            to_sorted_int64(after - before),
        )
        assert row.likeness == (
            len(before & after) / len(before | after) if before | after else 1
        )
    assert (
        min(row.cells for row in changes_by_id.values())
        == FINGERPRINT_CELLS
        < changes_by_id[500].cells
    )


def test_nulls_and_duplicates_without_broadcast_join(spark):
    duplicate_id_rows = [
        (3, make_paragraphs(range(90))),
        (3, make_paragraphs(range(100, 190))),
    ]
    old_rows = [
        (None, make_paragraphs(range(90))),
        (1, None),
        (2, "a\nb"),
        (2, "a\nb"),
        *duplicate_id_rows,
    ]
    new_rows = [(None, None), (1, " "), (2, "a"), *reversed(duplicate_id_rows)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes_by_id = changes(spark, old_rows, new_rows)
    summary = {
        doc_id: (len(row.removed), len(row.added), row.likeness)
        for doc_id, row in changes_by_id.items()
    }
    assert summary == {None: (90, 0, 0), 1: (0, 0, 1), 2: (1, 0, 0.5), 3: (0, 0, 1)}


def test_empty_snapshots(spark):
    assert changes(spark, [], []) == {}
