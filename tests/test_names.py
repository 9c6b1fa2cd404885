"""Test name matching against a brute-force reference, using synthetic misspellings."""

import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests.support import create_df, collect_sorted_rows, sample_data_dir
from tillhouse.quality.names import (
    find_frequent_values,
    fuzzy_match_names,
    run_approx_frequent_keys,
    run_match_misspelled_retailers,
    find_spelling_variants,
)
from tillhouse.schemas import FEED, RETAILER
from tillhouse.sources.inputs import read_input


def names(spark, values):
    return create_df(spark, {"name": "string"}, [(value,) for value in values])


def collect_column(spark, data_dir, table, column):
    return [
        row[0] for row in read_input(spark, data_dir, table).select(column).collect()
    ]


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def brute_force_fuzzy_matches(feed_names, stored_names):
    known_names = set(stored_names) - {None}
    unmatched_counts = Counter(
        name for name in feed_names if name is not None and name not in known_names
    )
    return sorted(
        (name, candidate, distance, row_count)
        for name, row_count in unmatched_counts.items()
        for candidate in known_names
        if (
            distance := edit_distance(
                name.strip(" ").lower(), candidate.strip(" ").lower()
            )
        )
        <= 1
    )


def test_fuzzy_match_finds_all_pairs_within_one_edit(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aAb é😀", k=rng.randrange(6))) for _ in range(400)]
    long_name = "".join(rng.choices("abc", k=400))
    feed_names = [*words[:250], None, long_name + "x", long_name + "xy", "İ", "ΟΔΟΣ"]
    stored_names = [*words[250:], None, long_name, "i", "οδος"]
    assert collect_sorted_rows(
        fuzzy_match_names(names(spark, feed_names), names(spark, stored_names), "name")
    ) == brute_force_fuzzy_matches(feed_names, stored_names)


def test_misspelled_retailers_job(spark, odd_data):
    for data_dir in (sample_data_dir(0.001), odd_data):
        feed_names, stored_names = (
            collect_column(spark, data_dir, table, "retailer_name")
            for table in (FEED, RETAILER)
        )
        assert (
            collect_sorted_rows(run_match_misspelled_retailers(spark, data_dir))
            == brute_force_fuzzy_matches(feed_names, stored_names)
            != []
        )


def test_spelling_variants_are_grouped_by_unicode_normalization(spark):
    values = [
        "Émile",
        "E\u0301mile",
        " emile",
        "emile",
        "emile",
        "e mile",
        "Øre",
        "Ore",
        "Straße",
        "STRASSE",
        "ﬁn",
    ]
    values += [
        "fin",
        "ΟΔΌΣ",
        "οδος",
        "Йод",
        "иод",
        "İz",
        "iz",
        "한",
        "\u1112\u1161\u11ab",
        "Łódź",
        "Lodz",
        "",
        "  ",
    ]
    variants_by_key = defaultdict(Counter)
    for value in values:
        decomposed = unicodedata.normalize("NFD", value.strip(" "))
        variants_by_key[
            "".join(
                char for char in decomposed if unicodedata.category(char) != "Mn"
            ).lower()
        ][value] += 1
    expected = [
        (
            "name",
            spelling,
            min(counts, key=lambda variant: (-counts[variant], variant)),
            row_count,
            len(counts),
        )
        for counts in variants_by_key.values()
        if len(counts) > 1
        for spelling, row_count in counts.items()
    ]
    assert collect_sorted_rows(
        find_spelling_variants(names(spark, [*values, None]), ["name"])
    ) == sorted(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_value_at_frequency_threshold_is_found_despite_long_tail(spark, partitions):
    values = (
        ["at"] * 100
        + ["below"] * 99
        + [None] * 500
        + [f"rare {n}" for n in range(9301)]
    )
    assert collect_sorted_rows(
        find_frequent_values(names(spark, values).repartition(partitions), ["name"])
    ) == [("name", "at", 100)]


def test_frequent_keys_job(spark, odd_data):
    for data_dir in (sample_data_dir(0.01), odd_data):
        expected = []
        for column in ("product_name", "retailer_name", "city"):
            values = collect_column(spark, data_dir, FEED, column)
            counts = Counter(value for value in values if value is not None)
            expected += [
                (column, value, row_count)
                for value, row_count in counts.items()
                if 100 * row_count >= len(values)
            ]
        assert collect_sorted_rows(run_approx_frequent_keys(spark, data_dir)) == sorted(
            expected
        )


def test_fuzzy_match_finds_edit_at_any_position_in_long_name(spark):
    name, huge_name = (
        "".join(random.Random(length).choices("abcdef", k=length))
        for length in (130, 240_000)
    )
    typos = {
        name[:pos] + inserted + name[pos + num_deleted :]
        for pos in range(131)
        for inserted, num_deleted in (("x", 0), ("x", 1), ("", 1))
    }
    typos = typos - {name} | {huge_name[:99_999] + huge_name[100_000:]}
    feed_df = names(spark, [*typos, huge_name[:99_999] + "xx" + huge_name[100_000:]])
    matches = collect_sorted_rows(
        fuzzy_match_names(feed_df, names(spark, [name, huge_name]), "name"),
        "feed_name",
        "edit_distance",
    )
    assert matches == [(typo, 1) for typo in sorted(typos)]
