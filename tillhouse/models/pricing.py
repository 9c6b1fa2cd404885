"""Least squares models on log prices: price elasticity of demand and state price indexes."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sales import is_paid_sale, unit_price
from tillhouse.operators.facts import with_location_levels, with_product_name
from tillhouse.operators.joins import enrich
from tillhouse.runtime import checkpoint_dataframe, scratch_scope, stage_to_parquet
from tillhouse.schemas import FACTS, LOCATION, PRODUCT
from tillhouse.sources.inputs import read_inputs

# Maximum consecutive iterations without a lower residual before the solver is considered stalled.
_PATIENCE = 50

_STATE = ("region", "state")


def price_elasticity(
    facts: DataFrame,
    products: DataFrame,
    min_facts: int = 20,
    min_price_spread: float = 0.01,
) -> DataFrame:
    """Regress log units on log unit price for each product name. The slope is the elasticity.

    Products are excluded if they have too few facts, a single order size, or too little price variation.
    Moments are aggregated by product id and then combined by name, to avoid shuffling individual facts.
    """
    points = facts.filter(is_paid_sale()).withColumns(
        {"x": F.log(unit_price()), "y": F.log("units_sold")}
    )
    x, y = F.col("x"), F.col("y")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    product_stats = points.groupBy("product_id").agg(
        F.count("*").alias("facts"),
        F.min("units_sold").alias("fewest"),
        F.max("units_sold").alias("most"),
        *[F.sum(term).alias(name) for name, term in terms.items()],
    )
    means = (
        with_product_name(product_stats, products)
        .groupBy("product_name")
        .agg(
            F.sum("facts").alias("fact_count"),
            (F.min("fewest") < F.max("most")).alias("units_vary"),
            *[(F.sum(name) / F.sum("facts")).alias(name) for name in terms],
        )
    )
    variance_x = F.col("xx") - x * x
    variance_y = F.col("yy") - y * y
    covariance = F.col("xy") - x * y
    slope = F.try_divide(covariance, variance_x)
    is_eligible = (
        (F.col("fact_count") >= min_facts)
        & F.col("units_vary")
        & (variance_x > min_price_spread**2)
    )
    return means.filter(is_eligible).select(
        "product_name",
        "fact_count",
        slope.alias("elasticity"),
        (y - slope * x).alias("intercept"),
        F.try_divide(slope * covariance, variance_y).alias("r_squared"),
    )


def _solve_conjugate_gradient(
    system: DataFrame, matvec: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Add the zero-sum ``solution`` of a positive definite system, solved to a relative residual of ``tolerance``.

    ``system`` has a row per unknown, with its right-hand side (``target``) and matrix ``diagonal``. ``matvec`` adds
    the product of the matrix and the ``direction`` column as ``image``. Only dot products are collected to the driver.
    """
    solution, residual, direction, image = map(
        F.col, ("solution", "residual", "direction", "image")
    )
    preconditioned = residual / F.col("diagonal")
    mean, sq_norm = (
        system.agg(F.avg("target"), F.sum(F.col("target") ** 2)).fillna(0).first()
    )
    threshold = tolerance * max(math.sqrt(sq_norm), 1.0)
    vectors = system.withColumns(
        {
            "solution": F.lit(0.0),
            "direction": F.lit(0.0),
            "residual": F.col("target") - mean,
        }
    )
    best_norm = math.inf
    stalled_steps = 0
    previous_rho = math.inf
    while True:
        sq_norm, rho, offset = vectors.agg(
            F.sum(residual**2), F.sum(residual * preconditioned), F.avg(preconditioned)
        ).first()
        norm = math.sqrt(sq_norm or 0)
        if norm <= threshold:
            return vectors
        best_norm, stalled_steps = (
            (norm, 0) if norm < best_norm else (best_norm, stalled_steps + 1)
        )
        if not math.isfinite(norm) or stalled_steps > _PATIENCE:
            raise ArithmeticError(
                f"The solver stalled at a residual of {norm}, short of {threshold}"
            )
        with_direction = vectors.withColumn(
            "direction", preconditioned - offset + rho / previous_rho * direction
        )
        vectors = stage_to_parquet(matvec(with_direction.drop("image")))
        curvature, image_mean = vectors.agg(
            F.sum(direction * image), F.avg(image)
        ).first()
        step_size = rho / curvature if curvature else math.nan
        previous_rho = rho
        vectors = vectors.withColumns(
            {
                "solution": solution + step_size * direction,
                "residual": residual - step_size * (image - image_mean),
            }
        )


def _compute_centred_sums(cells: DataFrame, value_column: str) -> DataFrame:
    """Compute each state's summed deviation from product means (``excess``) and its diagonal term (``own_weight``)."""
    weight = F.col("facts")
    product_means = cells.groupBy("product_id").agg(
        F.sum(weight).alias("product_facts"),
        (F.sum(weight * F.col(value_column)) / F.sum(weight)).alias("mean"),
    )
    return (
        enrich(
            cells,
            F.struct(*_STATE),
            [(stage_to_parquet(product_means), ["product_id"])],
        )
        .groupBy(*_STATE)
        .agg(
            F.sum(weight).alias("fact_count"),
            F.sum(weight * (F.col(value_column) - F.col("mean"))).alias("excess"),
            F.sum(weight * (1 - weight / F.col("product_facts"))).alias("own_weight"),
        )
    )


def _with_matrix_vector_product(cells: DataFrame, vectors: DataFrame) -> DataFrame:
    with_direction = enrich(
        cells, "product_id", [(vectors.select(*_STATE, "direction"), _STATE)]
    )
    sums = _compute_centred_sums(with_direction, "direction").select(*_STATE, "excess")
    return (
        vectors.join(sums, list(_STATE))
        .withColumn("image", F.col("excess") + F.col("direction"))
        .drop("excess")
    )


def estimate_state_price_levels(
    facts: DataFrame, locations: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Estimate each state's price index, controlling for product mix. The indexes have a geometric mean of 100.

    Fits log unit price as a product effect plus a state effect, with a ridge penalty of 1 on the latter. Product
    effects are eliminated by centring within each product. State effects are then solved by conjugate gradient
    over a table with a row per product and state, which scales to any number of either. Raises
    ``ArithmeticError`` if the solver does not converge to the tolerance.
    """
    with scratch_scope(facts.sparkSession):
        cells = stage_to_parquet(
            with_location_levels(
                facts.filter(is_paid_sale()).dropna(subset=["product_id"]),
                locations,
                *_STATE,
            )
            .groupBy("product_id", *_STATE)
            .agg(
                F.count("*").alias("facts"),
                F.avg(F.log(unit_price())).alias("log_price"),
            )
        )
        system = _compute_centred_sums(cells, "log_price").select(
            *_STATE,
            "fact_count",
            F.col("excess").alias("target"),
            (F.col("own_weight") + 1).alias("diagonal"),
        )
        solved = _solve_conjugate_gradient(
            stage_to_parquet(system),
            partial(_with_matrix_vector_product, cells),
            tolerance,
        )
        price_index = (100 * F.exp("solution")).alias("price_index")
        return checkpoint_dataframe(
            solved.select(*_STATE, "fact_count", price_index), outlives_scope=True
        )


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return price_elasticity(*read_inputs(spark, data_dir, FACTS, PRODUCT))


def run_state_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's price index, controlling for product mix."""
    return estimate_state_price_levels(*read_inputs(spark, data_dir, FACTS, LOCATION))
