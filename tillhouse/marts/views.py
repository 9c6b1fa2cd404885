"""Analyst-facing views. Both read from the stored marts rather than the fact table."""

from pyspark.sql import DataFrame

from tillhouse.marts.market import MARKET_PERFORMANCE
from tillhouse.marts.product import PRODUCT_ANALYTICS
from tillhouse.schemas import PRODUCT
from tillhouse.sources.views import View, publish_view
from tillhouse.sources.warehouse import Warehouse

PRODUCT_LIFECYCLE_PROFITABILITY = View(
    "product_lifecycle_profitability",
    (PRODUCT_ANALYTICS, PRODUCT),
    """
    SELECT product_name, date_first_sold, total_units_sold, total_sales, total_profit,
           lifecycle_stage, avg_unit_price, avg_unit_cost
    FROM {product_analytics} AS mart JOIN {dim_product} AS entry USING (product_id)
    """,
)

MARKET_PENETRATION = View(
    "market_penetration", (MARKET_PERFORMANCE,), "SELECT * FROM {market_performance}"
)

VIEWS = (PRODUCT_LIFECYCLE_PROFITABILITY, MARKET_PENETRATION)


def publish_views(
    warehouse: Warehouse, database: str | None = None
) -> dict[str, DataFrame]:
    """Publish both views and return their DataFrames, keyed by view name."""
    return {view.name: publish_view(warehouse, view, database) for view in VIEWS}
