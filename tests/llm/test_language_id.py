import zlib
from collections import Counter
from math import exp, log

import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    generate_text,
    write_documents_table,
)
from tests.support import collect_sorted_rows, sample_data_dir
from tillhouse.llm.corpus import read_table
from tillhouse.llm.language_id import (
    NGramFeaturizer,
    identify_languages,
    run_identify_languages,
    train_language_classifier,
)

LABELLED_ROWS = [
    (n, generate_text(n, 30, lang), lang, "s")
    for n, lang in enumerate(["aa", "aa", "bb", "cc"] * 10)
]


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [(90, None, "dd", "s"), (91, "text", None, "s")]
    return train_language_classifier(
        spark.createDataFrame(LABELLED_ROWS + invalid_rows, DOCUMENTS_SCHEMA),
        ngrams=NGramFeaturizer(3, 22),
    )


def ngrams(text):
    padded = f"   {text} "
    raw_ngrams = (
        padded[end - n : end] for n in (1, 2, 3) for end in range(3, len(padded) + 1)
    )
    return [gram.lstrip() for gram in raw_ngrams if gram.strip()]


@pytest.mark.parametrize("text", ["e", "a e", "na ei", "q"])
def test_posterior_matches_naive_bayes_without_hashing(classifier, text):
    scores = {}
    for lang in SYLLABLES:
        training_texts = [row[1] for row in LABELLED_ROWS if row[2] == lang]
        counts = Counter(
            gram for training_text in training_texts for gram in ngrams(training_text)
        )
        log_likelihood = sum(
            log(0.99 * counts[gram] / counts.total() + 0.01 / 2**22)
            for gram in ngrams(text)
        )
        scores[lang] = len(training_texts) * exp(log_likelihood / 3)
    (lang,), (score,) = classifier.predict(pa.array([text]))
    assert lang == max(scores, key=scores.get)
    assert score == pytest.approx(scores[lang] / sum(scores.values()), rel=1e-4)


def test_edge_case_texts(spark, classifier):
    texts = [
        None,
        "",
        "12 + 3 — 😀",
        generate_text(1, 300_000, "bb"),
        "ДАНИКО",
        "ДАНИКО",
    ]
    texts_df = spark.createDataFrame(
        [(n, text, "old") for n, text in enumerate(texts)],
        "n int, text string, score string",
    )
    predictions = collect_sorted_rows(
        identify_languages(texts_df, classifier), "n", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == [
        "und",
        "und",
        "und",
        "bb",
        "cc",
        "cc",
    ]
    assert [round(score) for _, _, score in predictions] == [0, 0, 0, 1, 1, 1]
    assert classifier.languages == ["aa", "bb", "cc"]


def test_scores_full_text_independently_of_batch(classifier):
    mixed_text = generate_text(1, 500, "aa") + " " + generate_text(1, 5000, "cc")
    single_result = classifier.predict(pa.array(["e"]))
    batch_result = classifier.predict(pa.array([mixed_text, "e"]))
    assert batch_result[0][0] == "cc" and batch_result[1][1] == single_result[1][0]


def test_breaks_ties_alphabetically_by_language(spark):
    same_text_df = spark.createDataFrame(
        [(1, "abc", "zz", None), (2, "abc", "yy", None)], DOCUMENTS_SCHEMA
    )
    predictions_df = identify_languages(
        same_text_df, train_language_classifier(same_text_df)
    )
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("yy", 0.5)] * 2
    )


def test_no_training_data(spark, tmp_path):
    assert collect_sorted_rows(
        run_identify_languages(
            spark, write_documents_table(tmp_path, ["abc"], lang=[None])
        )
    ) == [(0, False, "und", 0)]
    assert (
        run_identify_languages(
            spark, write_documents_table(tmp_path, [], lang=[])
        ).collect()
        == []
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(30)]
    labels = ["secret" if is_held_out else "aa" for is_held_out in held_out]
    data_dir = write_documents_table(
        tmp_path, [generate_text(n, 20) for n in range(30)], lang=labels
    )
    predictions = collect_sorted_rows(
        run_identify_languages(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    assert predictions == [(n, held_out[n], "aa") for n in range(30)]


def test_held_out_accuracy(spark):
    predictions_df = run_identify_languages(spark, sample_data_dir(0.01)).filter(
        "held_out"
    )
    pairs = collect_sorted_rows(
        predictions_df.join(
            read_table(spark, sample_data_dir(0.01), "documents"), "doc_id"
        ),
        "lang",
        "lang_pred",
    )
    assert sum(lang == lang_pred for lang, lang_pred in pairs) >= 0.98 * len(pairs) > 0
