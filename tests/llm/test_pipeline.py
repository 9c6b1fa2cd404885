from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    generate_text,
    write_documents_table,
    split_words,
)
from tillhouse.runtime import stage_to_parquet


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [
        (n, generate_text(n, (300, 1000, 600)[n % 3], lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    unlabelled_row = (40, generate_text(40, 80, "bb"), None, None)
    long_row = (41, generate_text(41, 4500), "aa", "s0")
    null_id_row = (None, generate_text(42, 80), "aa", "s0")
    invalid_rows = [
        (50, None, "aa", "s0"),
        (51, "", "aa", "s0"),
        (52, "12 34 !", "bb", "s1"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (60, *clean_rows[1][1:]),
        (61, replace_random_words(clean_rows[2][1], 1, 1), "aa", "s1"),
    ]
    rows = [
        *clean_rows,
        unlabelled_row,
        long_row,
        null_id_row,
        *invalid_rows,
        *duplicate_rows,
    ]
    docs = spark.createDataFrame(
        [(*row, "x", "y") for row in rows],
        f"{DOCUMENTS_SCHEMA}, score string, row string",
    )

    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage_to_parquet(stage(spark, docs, "unused"))
        stage_outputs.append(docs.collect())
    filtered_rows, deduplicated_rows, mixed_rows, packed_rows = stage_outputs

    expected_rows = [
        (*row, "x", "y")
        for row in [
            *clean_rows,
            (40, unlabelled_row[1], "bb", None),
            long_row,
            null_id_row,
        ]
    ]
    assert Counter(map(tuple, filtered_rows)) == Counter(
        expected_rows + [(*row, "x", "y") for row in duplicate_rows]
    )
    assert Counter(map(tuple, deduplicated_rows)) == Counter(expected_rows)
    row_counts = Counter(map(tuple, mixed_rows))
    # All sources except s1 are capped at two epochs, leaving s1 a target of 11,170 of its 13 x 1,000 words.
    assert (
        sorted(row_counts[row] for row in expected_rows if row[3] == "s1")
        == [0] + [1] * 12
    )
    assert {row_counts[row] for row in expected_rows if row[3] != "s1"} == {2} and set(
        row_counts
    ) <= set(expected_rows)
    token_counts = Counter()
    for row in mixed_rows:
        token_counts[row.doc_id] += len(split_words(row.text)) + 1
    for row in packed_rows:
        token_counts[row.doc_id] -= row.n_tokens
    assert not any(token_counts.values())


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = spark.createDataFrame(
        [(1, "é", None, None), (2, "12", None, None), (3, None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ] == [1]


def test_no_documents(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_documents_table(tmp_path, [], lang=[], source=[])
        ).collect()
        == []
    )
