"""Schema definitions for the input tables and the star schema."""

from dataclasses import dataclass

MONEY = "decimal(18,2)"
MARGIN = "decimal(5,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its column types, in column order."""

    name: str
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A dimension table with a surrogate key and a natural key."""

    member: str
    id_column: str
    natural_key: tuple[str, ...]


# Columns the loader uses for deduplication and stratified sampling.
STRATUM_COLUMNS = ("sales_method", "region", "state", "product_name")

# Maps sales CSV headers to warehouse column names.
CSV_HEADERS = {
    "Retailer": "retailer_name",
    "Retailer ID": "retailer_id",
    "Invoice Date": "invoice_date",
    "Region": "region",
    "State": "state",
    "City": "city",
    "Product": "product_name",
    "Price per Unit": "price_per_unit",
    "Units Sold": "units_sold",
    "Total Sales": "total_sales",
    "Operating Profit": "operating_profit",
    "Operating Margin": "operating_margin",
    "Sales Method": "sales_method",
}
SALE_COLUMNS = tuple(CSV_HEADERS.values())

FEED = Table(
    "sales_feed",
    {"row_seq": "bigint", "source_file": "string"}
    | {
        column: "bigint" if column == "retailer_id" else "string"
        for column in SALE_COLUMNS
    },
)

CSV_LINES = Table(
    "sales_csv_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
)

RETAILER = Dimension(
    "dim_retailer",
    {"retailer_entry_id": "bigint", "retailer_id": "bigint", "retailer_name": "string"},
    member="retailer",
    id_column="retailer_entry_id",
    natural_key=("retailer_id", "retailer_name"),
)

PRODUCT = Dimension(
    "dim_product",
    {"product_id": "bigint", "product_name": "string", "price_per_unit": MONEY},
    member="product",
    id_column="product_id",
    natural_key=("product_name",),
)

LOCATION = Dimension(
    "dim_location",
    {"location_id": "bigint", "region": "string", "state": "string", "city": "string"},
    member="location",
    id_column="location_id",
    natural_key=("region", "state", "city"),
)

DIMENSIONS = (RETAILER, PRODUCT, LOCATION)

FACTS = Table(
    "sales_transaction",
    {
        "transaction_id": "bigint",
        "retailer_entry_id": "bigint",
        "product_id": "bigint",
        "location_id": "bigint",
        "invoice_date": "timestamp_ntz",
        "units_sold": "int",
        "total_sales": MONEY,
        "operating_profit": MONEY,
        "operating_margin": MARGIN,
        "sales_method": "string",
    },
)

# The fact table plus lineage columns identifying the source feed row; null for facts that bypassed the loader.
FACTS_WITH_LINEAGE = Table(
    FACTS.name, FACTS.types | {"source_file": "string", "row_seq": "bigint"}
)

INSERTS = Table("transaction_inserts", FACTS.types | {"inserted_at": "timestamp_ntz"})

STAR_SCHEMA = (*DIMENSIONS, FACTS)
