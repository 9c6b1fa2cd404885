"""Turn raw documents into training batches: language ID, near-duplicate removal, mixing and packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result is written to
Parquet in the shared directory, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table
from tillhouse.llm.language_id import identify_languages, train_language_classifier
from tillhouse.llm.mixing import cyclic_weights, mix_documents
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_words
from tillhouse.runtime import repartition_if_small, stage_to_parquet

# The predicted language must be more probable than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep the documents it classifies confidently.

    Texts that are null or contain no letters are always dropped. If no document is labelled, that is the only filter.
    Retained rows are unchanged, except that a null ``lang`` is filled with the predicted language.
    """
    classifier = train_language_classifier(docs)
    if not classifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(
        repartition_if_small(docs).select("text", F.struct("*").alias("row")),
        classifier,
    )
    row_with_lang = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return (
        predictions_df.filter(F.col("score") > MIN_LANGUAGE_SCORE)
        .select(row_with_lang.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group and one copy of any repeated row."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share. Null counts as a separate source."""
    return mix_documents(docs, cyclic_weights())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row, including repeated rows, into length-bucketed batches of sequences."""
    return pack_words(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table in ``sf_dir``, and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs
