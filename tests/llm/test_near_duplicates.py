import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    replace_random_words,
    generate_text,
    write_documents_table,
    split_words,
)
from tests.support import collect_sorted_rows, settings
from tillhouse.llm.components import smallest_reachable
from tillhouse.llm.lsh_forest import LSHForestConfig, find_candidate_pairs
from tillhouse.llm.minhash import shingle_sets, minhash_signatures
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    run_near_duplicate_groups,
)
from tillhouse.llm.prefix_filter import find_unconnected_pairs, build_prefix_index

SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_edges(sets):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    }


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_groups_match_brute_force_comparison(spark, tmp_path):
    original = generate_text(0, 150)
    shared_prefix = generate_text(1, 90)
    texts = [
        *(replace_random_words(original, n, n % 9) for n in range(250)),
        *(f"{shared_prefix} {generate_text(n, 10 + n % 40, 'bb')}" for n in range(120)),
        *(make_numbered_words(1000 + 10 * n, 1100 + 10 * n) for n in range(25)),
        *(generate_text(n, 60, "cc") for n in range(50)),
        *[
            make_numbered_words(0, 79),
            make_numbered_words(0, 104),
            make_numbered_words(200, 278),
            make_numbered_words(200, 304),
        ],
        *[
            None,
            None,
            "",
            " \n",
            "One Two",
            "one\ttwo",
            "one",
            "É",
            "é",
            "a a a a a",
            "a a a a a a a",
        ],
        *[
            generate_text(7, 60_000),
            replace_random_words(generate_text(7, 60_000), 1, 900),
        ],
    ]
    random.Random(1).shuffle(texts)
    sets = list(map(shingles, texts))
    labels = reference_components(len(sets), brute_force_edges(sets))
    with settings(spark, SMALL_BATCH_CONF):
        actual = collect_sorted_rows(
            run_near_duplicate_groups(spark, write_documents_table(tmp_path, texts))
        )
    assert actual == [
        (n, len(sets[n]), labels[n], labels[n] == n) for n in range(len(sets))
    ]


def test_minhash_signatures_estimate_jaccard_similarity():
    sets = shingle_sets(
        pa.array([make_numbered_words(0, 704), None, make_numbered_words(100, 804)]), 5
    )
    first_signature, empty_signature, second_signature = minhash_signatures(sets, 4096)
    assert np.mean(first_signature == second_signature) == pytest.approx(0.75, abs=0.03)
    assert not empty_signature.any()


def test_lsh_forest_increases_depth_only_in_dense_regions(spark):
    sparse_paths = [(1, 1, 0), (1, 2, 0), (1, 3, 0)]
    dense_paths = [(2, 1, 0), (2, 1, 1), (2, 1, 2), (2, 2, 0), (2, 2, 1), (2, 2, 2)]
    paths = [(0, 0, 0), *sparse_paths, *dense_paths, (3, 0, 0)]
    rows = [(n, np.array(path, np.uint16).tobytes()) for n, path in enumerate(paths)]
    signatures_df = spark.createDataFrame(rows, "doc_id long, signature binary")
    candidate_pairs = collect_sorted_rows(
        find_candidate_pairs(
            signatures_df,
            LSHForestConfig(trees=1, min_depth=1, max_depth=3, region_size=3),
        )
    )
    assert [left for left, right, _ in candidate_pairs if left == right] == [
        0,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
    ]
    expected_pairs = [
        *combinations((1, 2, 3), 2),
        *combinations((4, 5, 6), 2),
        (6, 7),
        *combinations((7, 8, 9), 2),
    ]
    assert [
        (left, right) for left, right, _ in candidate_pairs if left < right
    ] == expected_pairs


def test_prefix_filter_has_no_false_negatives_with_small_tiles(spark):
    rng = random.Random(2)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)]
    index_df = build_prefix_index(
        spark.createDataFrame(
            enumerate(map(list, sets)), "doc_id long, shingles array<long>"
        ),
        75,
    )
    unconnected_df = index_df.withColumns(
        {"component": F.col("doc_id"), "leader_component": F.col("leader")}
    )
    assert brute_force_edges(sets) <= set(
        collect_sorted_rows(find_unconnected_pairs(unconnected_df, tile_entries=16))
    )
    assert find_unconnected_pairs(
        index_df.withColumns({"component": F.lit(0), "leader_component": F.lit(0)})
    ).isEmpty()


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_connected_components_within_and_across_tasks(spark, links_per_task):
    rng = random.Random(3)
    nodes = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *(tuple(rng.sample(nodes[60:], 2)) for _ in range(70)),
    ]
    labels = reference_components(200, edges)
    components_df = smallest_reachable(
        spark.createDataFrame(edges, "left long, right long"), links_per_task
    )
    assert collect_sorted_rows(components_df) == [
        (node, labels[node])
        for node in sorted({endpoint for edge in edges for endpoint in edge})
    ]


@pytest.fixture
def odd_rows(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 1, 1)),
        (None, text.upper()),
        (None, "alone"),
        (3, None),
        (4, None),
    ]
    schema = "doc_id long, text string, kept string, row string"
    return spark.createDataFrame([(*row, "x", "y") for row in rows], schema)


def test_null_and_duplicate_ids(odd_rows):
    actual = collect_sorted_rows(
        near_duplicate_groups(odd_rows), "doc_id", "component_id", "kept"
    )
    assert actual[:2] == [(None, None, True), (None, 5, False)]
    assert actual[2:] == [
        (3, 3, True),
        (4, 4, True),
        (5, 5, True),
        (5, 5, True),
        (9, 5, False),
    ]


def test_deduplication_keeps_one_row_per_group_and_all_columns(odd_rows):
    deduplicated_df = drop_near_duplicates(odd_rows.dropna(subset=["doc_id"]))
    assert collect_sorted_rows(deduplicated_df) == [
        (3, None, "x", "y"),
        (4, None, "x", "y"),
        (5, generate_text(1, 100), "x", "y"),
    ]


def test_no_documents(spark, tmp_path):
    assert (
        run_near_duplicate_groups(spark, write_documents_table(tmp_path, [])).collect()
        == []
    )
