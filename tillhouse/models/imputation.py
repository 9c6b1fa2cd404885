"""Operating margin and sales method models, used to impute missing values and evaluate later sales.

Both models are lookup tables with a row per retailer, product or other feature value. They are fitted by
aggregation and applied by joins, so neither the facts nor the models have to fit on one machine.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sales import invoice_day
from tillhouse.operators.joins import enrich
from tillhouse.runtime import checkpoint_dataframe, stage_to_parquet
from tillhouse.schemas import FACTS
from tillhouse.sources.inputs import read_input

SALES_METHODS = ("Online", "In-store", "Outlet")

_TRAIN_BEFORE = date(2023, 10, 1)

# Margin effects in fitting order, mapped to their shrinkage: the fact count at which the effect gets half weight.
_MARGIN_EFFECTS = {"method": 1, "retailer_entry_id": 8, "product_id": 8}

# Margins are fitted in integer basis points, so predictions do not depend on summation order.
_BASIS_POINTS = 10_000


def _split_training_data(
    facts: DataFrame, is_labelled: Column, train_before: date
) -> tuple[DataFrame, DataFrame]:
    """Split facts into training rows (labelled and dated before ``train_before``) and all remaining rows."""
    is_training = F.coalesce(is_labelled & (invoice_day() < train_before), F.lit(False))
    return facts.filter(is_training), facts.filter(~is_training)


def predict_operating_margin(facts: DataFrame, train_before: date) -> DataFrame:
    """Predict the margin of each fact that is after the training period, undated or missing a margin.

    The prediction is the global mean plus sales method, retailer and product effects. Each effect is fitted to
    the residuals of the previous ones and shrunk towards zero for small samples. Unseen values have zero effect.
    """
    with_features = facts.withColumn("method", F.lower(F.trim("sales_method")))
    training, to_score = _split_training_data(
        with_features, F.col("operating_margin").isNotNull(), train_before
    )
    margin_sum = F.sum(
        (F.col("operating_margin") * _BASIS_POINTS).cast("bigint")
    ).alias("margins")
    group_totals = checkpoint_dataframe(
        training.groupBy(*_MARGIN_EFFECTS).agg(F.count("*").alias("facts"), margin_sum)
    )
    global_mean = round(
        group_totals.agg(F.sum("margins") / F.sum("facts")).first()[0] or 0
    )

    predicted_bps = F.lit(global_mean)
    effect_tables = []
    for key, shrinkage in _MARGIN_EFFECTS.items():
        residual_sum = F.sum(F.col("margins") - F.col("facts") * predicted_bps)
        effect = F.rint(residual_sum / (F.sum("facts") + shrinkage)).cast("bigint")
        with_effects = enrich(group_totals, F.struct(*_MARGIN_EFFECTS), effect_tables)
        effect_tables.append(
            (
                stage_to_parquet(
                    with_effects.groupBy(key).agg(effect.alias(f"{key}_effect"))
                ),
                [key],
            )
        )
        predicted_bps += F.coalesce(f"{key}_effect", F.lit(0))

    prediction = (predicted_bps / _BASIS_POINTS).alias("predicted_margin")
    return enrich(to_score, "transaction_id", effect_tables).select(
        "transaction_id", "operating_margin", prediction
    )


def _method_features() -> dict[str, Column]:
    return {
        "retailer": F.col("retailer_entry_id"),
        "margin_band": F.floor(F.col("operating_margin") * 50).cast("bigint"),
        "size_band": F.floor(F.log2("units_sold")),
    }


def _fit_naive_bayes(
    training: DataFrame, features: Sequence[str]
) -> tuple[list[float], dict[str, DataFrame]]:
    """Return each sales method's unnormalised prior and, per feature, a table of likelihoods by value and method."""
    counts_by_method = F.array(
        *[F.count_if(F.col("sales_method") == method) for method in SALES_METHODS]
    )
    feature_values = training.unpivot(
        "sales_method", list(features), "feature", "value"
    )
    counts = checkpoint_dataframe(
        feature_values.groupBy("feature", "value").agg(counts_by_method.alias("facts"))
    )

    count_columns = [F.col("facts")[index] for index in range(len(SALES_METHODS))]
    totals = (
        counts.groupBy("feature")
        .agg(F.count("*"), F.array(*map(F.sum, count_columns)))
        .collect()
    )
    cardinalities = {feature: cardinality for feature, cardinality, _ in totals}
    class_counts = totals[0][-1] if totals else [0] * len(SALES_METHODS)

    def compute_likelihoods(feature: str) -> DataFrame:
        smoothed = [
            (n + 1) / (total + cardinalities.get(feature, 1))
            for n, total in zip(count_columns, class_counts)
        ]
        observed = counts.filter(
            (F.col("feature") == feature) & F.col("value").isNotNull()
        )
        return observed.select(
            F.col("value").alias(feature),
            F.array(*smoothed).alias(f"{feature}_likelihoods"),
        )

    return [total + 1.0 for total in class_counts], {
        feature: stage_to_parquet(compute_likelihoods(feature)) for feature in features
    }


def impute_sales_method(facts: DataFrame, train_before: date) -> DataFrame:
    """Predict the sales method of each fact that is after the training period, undated or unlabelled.

    Uses naive Bayes with add-one smoothing over retailer, margin and order size. Null or unseen feature values
    do not affect the prediction.
    """
    features = _method_features()
    training, to_score = _split_training_data(
        facts.withColumns(features),
        F.col("sales_method").isin(*SALES_METHODS),
        train_before,
    )
    priors, likelihoods = _fit_naive_bayes(training, list(features))
    enriched = enrich(
        to_score,
        "transaction_id",
        [(table, [feature]) for feature, table in likelihoods.items()],
    )

    weights = [
        math.prod(
            (
                F.coalesce(F.col(f"{name}_likelihoods")[index], F.lit(1.0))
                for name in features
            ),
            start=prior,
        )
        for index, prior in enumerate(priors)
    ]
    best = F.array_max(
        F.arrays_zip(
            F.array(*weights).alias("weight"),
            F.lit(list(SALES_METHODS)).alias("method"),
        )
    )
    return enriched.select(
        "transaction_id",
        "sales_method",
        best["method"].alias("predicted_method"),
        F.greatest(best["weight"] / sum(weights), F.lit(1 / len(weights))).alias(
            "confidence"
        ),
    )


def run_predict_operating_margin(
    spark: SparkSession, data_dir: str, train_before: date = _TRAIN_BEFORE
) -> DataFrame:
    """Predict the operating margin for recent sales and for sales where it is missing."""
    return predict_operating_margin(read_input(spark, data_dir, FACTS), train_before)


def run_impute_sales_method(
    spark: SparkSession, data_dir: str, train_before: date = _TRAIN_BEFORE
) -> DataFrame:
    """Predict the sales method for recent sales and for sales where it is missing."""
    return impute_sales_method(read_input(spark, data_dir, FACTS), train_before)
