"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts features in a single pass into a task-local matrix, so only the partial counts are shuffled.
The log-probability matrix is broadcast, and scoring takes one more pass with no shuffle.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, row_sums
from tillhouse.llm.batches import (
    Columns,
    as_strings,
    map_batches,
    slice_batch,
    with_computed_columns,
)
from tillhouse.llm.corpus import in_fold, read_table
from tillhouse.runtime import repartition_if_small

UNDETERMINED = "und"

# Caps the size of the collected and broadcast matrix: 256 languages at the default number of features.
MAX_CELLS = 2**24

_SLICE_BYTES = 2**18
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


@dataclass(frozen=True)
class NGramFeaturizer:
    """Hashes n-grams of 1 to ``longest`` characters into feature indices of ``bits`` bits."""

    longest: int = 4
    bits: int = 16

    def characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated lowercase code points and their count per text. ASCII non-letters become spaces."""
        padded = [f" {text.lower()} " for text in as_strings(texts)]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        keep_mask = (code_points > 127) | (code_points - ord("a") < 26)
        return np.where(keep_mask, code_points, _SPACE), np.array(
            [len(text) for text in padded]
        )

    def features(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each n, yield the feature index of the n-gram ending at each character.

        Together with ``lengths``, the indices form a sparse text-by-feature matrix. Each text is implicitly
        left-padded with spaces. All-space n-grams hash to feature 0, which is ignored in scoring.
        """
        symbols = code_points - _SPACE
        starts = lengths_to_offsets(lengths)[:-1]
        hashes = np.zeros(len(code_points), np.uint32)
        for _ in range(self.longest):
            hashes = np.roll(hashes ^ (hashes >> 15), 1)
            hashes[starts] = 0
            hashes += symbols
            hashes *= _MULTIPLIER
            yield (hashes >> (32 - self.bits)).astype(np.intp)


@dataclass(frozen=True)
class LanguageClassifier:
    languages: list[str]
    ngrams: NGramFeaturizer
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        code_points, lengths = self.ngrams.characters(texts)
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        for features in self.ngrams.features(code_points, lengths):
            for language_index, log_probs in enumerate(self.log_probabilities):
                log_likelihoods[:, language_index] += row_sums(
                    log_probs.take(features), lengths, np.float32
                )
        # Each character is counted once per n-gram length, so rescale to avoid overstating the confidence.
        scores = log_likelihoods / self.ngrams.longest + self.log_priors
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = row_sums(_build_letter_mask()[code_points], lengths) > 0
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def _count_features(
    examples: DataFrame, languages: list[str], ngrams: NGramFeaturizer
) -> np.ndarray:
    """Return the language-by-feature count matrix over all (text, label) examples."""
    num_cells = len(languages) << ngrams.bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_cells, np.int64)
        for batch in batches:
            for texts, labels in slice_batch(batch.columns, _SLICE_BYTES):
                code_points, lengths = ngrams.characters(texts)
                label_indices = (
                    pc.index_in(labels, pa.array(languages, labels.type))
                    .to_numpy()
                    .astype(np.intp)
                )
                row_offsets = np.repeat(label_indices << ngrams.bits, lengths)
                for features in ngrams.features(code_points, lengths):
                    np.add.at(counts, row_offsets + features, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield nonzero_cells, counts[nonzero_cells]

    totals = (
        map_batches(examples, "cell int, n long", count_partition)
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    matrix = np.zeros(num_cells, np.float32)
    matrix[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return matrix.reshape(len(languages), 2**ngrams.bits)


def train_language_classifier(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    ngrams: NGramFeaturizer = NGramFeaturizer(),
    smoothing: float = 0.01,
) -> LanguageClassifier:
    """Train on the full text of every row with a non-null text and label. Rows are not deduplicated.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over the features. Unlike
    additive smoothing, it gives unseen n-grams the same probability however much training data a language has.
    """
    examples = labelled.select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("label")
    ).dropna()
    max_languages = MAX_CELLS >> ngrams.bits
    label_counts = dict(
        examples.groupBy("label")
        .count()
        .orderBy("label")
        .limit(max_languages + 1)
        .collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"A matrix of {ngrams.bits}-bit features holds {max_languages} languages; use fewer bits."
        )
    counts = _count_features(repartition_if_small(examples), list(label_counts), ngrams)
    counts[:, 0] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - smoothing) * frequencies + smoothing / 2**ngrams.bits
    )
    log_probabilities[:, 0] = 0
    return LanguageClassifier(
        list(label_counts),
        ngrams,
        np.log(list(label_counts.values())),
        log_probabilities,
    )


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, replacing existing columns with those names.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the training set was
    empty. Ties resolve to the language that sorts first. Each row is scored independently on its full text.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(classifier)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        documents,
        schema,
        lambda texts: broadcast_model.value.predict(texts),
        text,
        max_bytes=_SLICE_BYTES,
    )


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on 75% of the documents and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold("doc_id", 2, 4).alias("held_out")
    )
    classifier = train_language_classifier(documents.filter(~F.col("held_out")))
    return identify_languages(repartition_if_small(documents), classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
