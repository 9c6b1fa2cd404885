"""Load feed rows into the star schema.

``prepare_load`` selects the rows to load without writing to the warehouse. ``write_load`` then inserts new
dimension members, appends the facts and records the row counts, all in one transaction.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import all_not_null
from tillhouse.marts.refresh import refresh_market_performance
from tillhouse.marts.upkeep import append_facts
from tillhouse.marts.views import MARKET_PENETRATION
from tillhouse.operators.dimensions import (
    find_new_members,
    get_latest_prices,
    build_new_entries,
    compute_product_changes,
)
from tillhouse.operators.facts import (
    FACT_KEYS,
    Dimensions,
    build_facts,
    join_dimensions,
    assign_transaction_ids,
)
from tillhouse.operators.integrity import require_valid_keys
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.sampling import (
    dedup_keep_first,
    representative_sample,
    top_up_sample,
)
from tillhouse.runtime import (
    checkpoint_dataframe,
    run_concurrently,
    build_sum_aggregates,
    scratch_scope,
    repartition_if_small,
    stage_with_sums,
)
from tillhouse.schemas import (
    DIMENSIONS,
    FACTS,
    FEED,
    LOCATION,
    PRODUCT,
    RETAILER,
    SALE_COLUMNS,
    STRATUM_COLUMNS,
    Dimension,
    Table,
)
from tillhouse.sources.feed import (
    get_malformed_rows,
    find_malformed_values,
    parse_feed,
    read_feed,
    filter_valid_rows,
)
from tillhouse.sources.inputs import read_dimensions
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import Transaction, Warehouse

QUARANTINE = Table("quarantined_feed", FEED.types)

STAGES = (
    "read",
    "valid",
    "deduplicated",
    "sampled",
    "facts",
    "new_retailers",
    "new_products",
    "new_locations",
)

# Row counts by stage: one row per load, or one per ``source_file`` for per-file loads.
LOAD_COUNTS = Table(
    "load_counts",
    {"warehouse_version": "bigint", "source_file": "string"}
    | dict.fromkeys(STAGES, "bigint"),
)
SAMPLED_ROWS = Table(
    "drawn_rows",
    {
        "warehouse_version": "bigint",
        "sample_no": "bigint",
        "is_top_up": "boolean",
        "row_seq": "bigint",
    },
)

# Columns of a stored fact, denormalized with its natural keys.
SALE_DETAILS = (
    *RETAILER.natural_key,
    "product_name",
    "price_per_unit",
    *LOCATION.natural_key,
    "invoice_date",
    "units_sold",
    "total_sales",
    "operating_profit",
    "operating_margin",
    "sales_method",
)


class MalformedFeedError(ValueError):
    """Raised when a strict load encounters a value it cannot parse."""


@dataclass(frozen=True)
class LoadOptions:
    """Options that control which feed rows are loaded. The defaults load a small sample, not every sale.

    Attributes:
        dedup: Keep only the first row of each stratum, even if later rows are distinct sales.
        sample: Load one row per complete stratum, adding others only to reach ``min_rows``.
        min_rows: Minimum sample size, not an upper limit.
        seed: Random seed for sampling.
        strict: Fail on a malformed value before any write, instead of quarantining its row.
    """

    dedup: bool = True
    sample: bool = True
    min_rows: int = 500
    seed: int = 1
    strict: bool = False


SAMPLED_LOAD = LoadOptions()
FULL_LOAD = LoadOptions(dedup=False, sample=False)


@dataclass(frozen=True)
class PreparedLoad:
    """The rows of a load at each stage, all backed by one scratch table.

    Attributes:
        parsed: The retained and malformed rows, each representing ``feed_rows`` source rows.
        kept: The valid rows after deduplication. Retailers come from these.
        sampled: The rows to load. Products, locations and facts come from these.
        feed_order: Sort columns for ``kept``.
        load_order: Sort columns for ``sampled``. They determine fact id order and each product's latest price.
        tallies: DataFrames whose columns sum to the row counts of the stages up to ``facts``.
        malformed_count: Number of malformed rows in the feed.
    """

    parsed: DataFrame
    kept: DataFrame
    sampled: DataFrame
    feed_order: tuple[str, ...]
    load_order: tuple[str, ...]
    tallies: tuple[DataFrame, ...]
    malformed_count: int

    def rows_for(self, dimension: Dimension) -> DataFrame:
        return self.kept if dimension is RETAILER else self.sampled


@dataclass(frozen=True)
class LoadReport:
    """The facts and ``LOAD_COUNTS`` rows appended by a load, as stored."""

    facts: DataFrame
    counts: DataFrame

    @property
    def audit(self) -> DataFrame:
        return load_audit(self.counts)


def _raise_if_malformed(parsed: DataFrame) -> None:
    first_error = (
        find_malformed_values(get_malformed_rows(parsed))
        .orderBy("row_seq", "column_name")
        .first()
    )
    if first_error:
        raise MalformedFeedError(
            f"Malformed value in column {first_error.column_name} of row {first_error.row_seq} "
            f"of {first_error.source_file}: {first_error.raw_value!r}"
        )


def _feed_counters() -> dict[str, Column]:
    """Return per-row counter expressions for the stages before sampling."""
    is_valid = F.col("is_valid")
    feed_rows = F.col("feed_rows")
    return {
        "read": feed_rows,
        "valid": F.when(is_valid, feed_rows),
        "deduplicated": F.when(is_valid, 1),
    }


def _sample_counters(is_sampled: Column) -> dict[str, Column]:
    return {
        "sampled": F.when(is_sampled, 1),
        "facts": F.when(is_sampled & all_not_null(FACT_KEYS), 1),
    }


def _select_counters(
    df: DataFrame, counters: Mapping[str, Column | int], group_by: Sequence[str] = ()
) -> DataFrame:
    return df.select(
        *group_by, *[F.lit(value).alias(stage) for stage, value in counters.items()]
    )


def _is_always_sampled(options: LoadOptions) -> Column:
    """Return a predicate for retained rows that are always sampled. Deduplication leaves one candidate per stratum."""
    return (
        all_not_null(STRATUM_COLUMNS)
        if options.sample and options.dedup
        else F.lit(not options.sample)
    )


def prepare_load(
    parsed: DataFrame,
    options: LoadOptions,
    group_by: Sequence[str] = (),
    is_staged: bool = False,
) -> PreparedLoad:
    """Deduplicate and sample a parsed feed, reading it once.

    With ``group_by``, each group is treated as a separate feed, as if the groups were loaded sequentially in
    sort order. Rows are counted during staging; only per-group counts need an extra pass over a few columns.
    If ``is_staged`` is set, the feed is only staged again when deduplication is enabled.
    """
    if options.dedup:
        # Give each malformed row a unique dedup key, so it neither displaces a valid row nor gets dropped.
        keyed = parsed.withColumn(
            "malformed_row", F.when(~F.col("is_valid"), F.col("row_seq"))
        )
        parsed = dedup_keep_first(
            keyed, [*group_by, *STRATUM_COLUMNS, "malformed_row"], count_as="feed_rows"
        )
    else:
        parsed = parsed.withColumn("feed_rows", F.lit(1))
    is_always_sampled = _is_always_sampled(options)
    counters = _feed_counters() | _sample_counters(
        F.col("is_valid") & is_always_sampled
    )
    if is_staged and not options.dedup:
        totals = parsed.agg(*build_sum_aggregates(counters)).first().asDict()
    else:
        parsed, totals = stage_with_sums(parsed, counters)
    base_counts = (
        _select_counters(parsed, counters, group_by)
        if group_by
        else _select_counters(parsed.sparkSession.range(0, 1, 1, 1), totals)
    )
    malformed_count = totals["read"] - totals["valid"]
    if options.strict and malformed_count:
        _raise_if_malformed(parsed)

    valid_rows = filter_valid_rows(parsed).select(
        "row_seq", "source_file", *SALE_COLUMNS
    )
    feed_order = (*group_by, "row_seq")
    if not options.sample:
        return PreparedLoad(
            parsed,
            valid_rows,
            valid_rows,
            feed_order,
            feed_order,
            (base_counts,),
            malformed_count,
        )
    if options.dedup:
        base_sample = valid_rows.filter(is_always_sampled)
        candidates = valid_rows.filter(~is_always_sampled)
        sampled = top_up_sample(
            base_sample,
            candidates,
            options.min_rows,
            options.seed,
            per=group_by,
            sample_rows=totals["sampled"],
        )
        random_rows = sampled.filter("is_top_up")
    else:
        sampled = random_rows = representative_sample(
            valid_rows, STRATUM_COLUMNS, options.min_rows, options.seed, per=group_by
        )
    partial_counts = base_counts, _select_counters(
        random_rows, _sample_counters(F.lit(True)), group_by
    )
    load_order = (*group_by, "is_top_up", *STRATUM_COLUMNS, "row_seq")
    return PreparedLoad(
        parsed,
        valid_rows,
        sampled,
        feed_order,
        load_order,
        partial_counts,
        malformed_count,
    )


def prepare_feed(feed: DataFrame, options: LoadOptions) -> PreparedLoad:
    """Parse a raw feed and pass it to ``prepare_load``."""
    return prepare_load(parse_feed(repartition_if_small(feed)), options)


def write_dimensions(
    change: Transaction, load: PreparedLoad, prices: DataFrame | None = None
) -> dict[Dimension, DataFrame]:
    """Insert new dimension members, upsert ``prices`` (by default, the load's own), and return the inserted rows.

    The product dimension is rewritten only if a stored price changes.
    """

    def insert_members(dimension: Dimension) -> DataFrame:
        existing = change.read(dimension)
        new_members = build_new_entries(
            existing, load.rows_for(dimension), dimension, load.feed_order
        )
        change.append(dimension, new_members)
        return new_members

    def upsert_prices() -> DataFrame:
        incoming_prices = (
            get_latest_prices(load.sampled, load.load_order)
            if prices is None
            else prices
        )
        product_changes = compute_product_changes(change.read(PRODUCT), incoming_prices)
        if change.folders(PRODUCT) and product_changes.repriced_count:
            change.replace(PRODUCT, product_changes.applied_to(change.read(PRODUCT)))
        else:
            change.append(PRODUCT, product_changes.inserted)
        return product_changes.inserted

    tasks = [
        upsert_prices if dimension is PRODUCT else partial(insert_members, dimension)
        for dimension in DIMENSIONS
    ]
    return dict(zip(DIMENSIONS, run_concurrently(change.spark, *tasks)))


def number_load(change: Transaction, load: PreparedLoad) -> DataFrame:
    """Assign transaction ids to the load's pending facts, continuing from the highest stored id."""
    max_id = change.highest(FACTS, "transaction_id") or 0
    return assign_transaction_ids(load.sampled, load.load_order, max_id + 1)


def write_facts(change: Transaction, numbered_sales: DataFrame) -> DataFrame:
    """Append the facts and return them as written. Invalid keys prevent the transaction from committing."""
    dimensions = change.dimensions()
    facts = append_facts(change, build_facts(numbered_sales, dimensions))
    require_valid_keys(facts, dimensions)
    return facts


def set_malformed_aside(change: Transaction, load: PreparedLoad) -> None:
    """Append the load's malformed rows to the quarantine table with their raw values."""
    if load.malformed_count:
        change.append(QUARANTINE, get_malformed_rows(load.parsed))


def compute_stage_counts(
    load: PreparedLoad, new_members: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return row counts with one column per stage: a single row, or one per group if the load used ``group_by``."""
    increment = F.lit(1)
    group_by = load.feed_order[:-1]
    group_keys = [F.col("first_seen")[column].alias(column) for column in group_by]
    partial_counts = [
        *load.tallies,
        *[
            df.select(*group_keys, increment.alias(f"new_{dimension.member}s"))
            for dimension, df in new_members.items()
        ],
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    )
    return combined.groupBy(*group_by).agg(*_stage_sums())


def _stage_sums() -> list[Column]:
    return [F.coalesce(F.sum(stage), F.lit(0)).alias(stage) for stage in STAGES]


def load_audit(counts: DataFrame) -> DataFrame:
    """Sum the output of ``compute_stage_counts`` and unpivot it to one ``row_count`` per ``stage``."""
    return counts.agg(*_stage_sums()).unpivot([], list(STAGES), "stage", "row_count")


def write_load(
    change: Transaction, load: PreparedLoad, prices: DataFrame | None = None
) -> LoadReport:
    """Write the load's dimension members, then its facts and row counts."""
    new_members, numbered_sales = run_concurrently(
        change.spark,
        partial(write_dimensions, change, load, prices),
        partial(number_load, change, load),
    )
    counts = compute_stage_counts(load, new_members).withColumn(
        "warehouse_version", F.lit(change.version)
    )
    if "source_file" not in counts.columns:
        counts = counts.withColumn("source_file", F.lit(None))
    tasks = partial(write_facts, change, numbered_sales), partial(
        change.append, LOAD_COUNTS, counts
    )
    return LoadReport(*run_concurrently(change.spark, *tasks))


def dry_run(
    feed: DataFrame, dimensions: Dimensions, options: LoadOptions = SAMPLED_LOAD
) -> DataFrame:
    """Compute the load audit for a feed without modifying the warehouse."""
    with scratch_scope(feed.sparkSession):
        load = prepare_feed(feed, options)
        new_members = {
            dimension: find_new_members(existing, load.rows_for(dimension), dimension)
            for dimension, existing in dimensions.items()
        }
        return checkpoint_dataframe(
            load_audit(compute_stage_counts(load, new_members)), outlives_scope=True
        )


def load_sales(
    feed: DataFrame, warehouse: Warehouse, options: LoadOptions = SAMPLED_LOAD
) -> LoadReport:
    """Load a raw feed. Not idempotent: sales have no natural key, so reloading a feed appends duplicates."""
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        load = prepare_feed(feed, options)
        tasks = (
            partial(write_load, change, load),
            partial(set_malformed_aside, change, load),
        )
        report, _ = run_concurrently(warehouse.spark, *tasks)
    return report


def get_sale_details(
    facts: DataFrame, warehouse: Warehouse, key: str = "transaction_id"
) -> DataFrame:
    """Denormalize stored facts with their natural keys and the current product price."""
    return join_dimensions(facts, warehouse.dimensions()).select(key, *SALE_DETAILS)


def load_random_sample(
    feed: DataFrame, location: str, seed: int = 1
) -> tuple[LoadReport, DataFrame]:
    """Load a stratified sample that takes a random valid row from each stratum instead of the first.

    Returns the report and the sampled rows, numbered in sample order and joined to their resulting facts, if any.
    """
    warehouse = Warehouse.create(feed.sparkSession, location)
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        load = prepare_feed(feed, LoadOptions(dedup=False, seed=seed))

        def record_sample() -> DataFrame:
            numbered = number_rows(
                load.sampled.select(*load.load_order), load.load_order, "sample_no"
            )
            return change.append(
                SAMPLED_ROWS,
                numbered.withColumn("warehouse_version", F.lit(change.version)),
            )

        tasks = (
            partial(write_load, change, load),
            record_sample,
            partial(set_malformed_aside, change, load),
        )
        report, sampled_rows, _ = run_concurrently(warehouse.spark, *tasks)
    with_facts = sampled_rows.join(
        join_dimensions(report.facts, warehouse.dimensions()), "row_seq", "left"
    )
    return report, with_facts.select(
        "sample_no", "is_top_up", "row_seq", "transaction_id", *SALE_DETAILS
    )


def run_load_feed_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one random valid row per stratum into the existing warehouse, and return the sample with its facts."""
    return load_random_sample(
        read_feed(spark, data_dir), Warehouse.scratch(spark, data_dir).location
    )[1]


def run_load_feed_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's default sample into the existing warehouse, and return the appended facts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return get_sale_details(
        load_sales(read_feed(spark, data_dir), warehouse).facts, warehouse
    )


def run_load_feed_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid feed row into the existing warehouse, and return the appended facts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return get_sale_details(
        load_sales(read_feed(spark, data_dir), warehouse, FULL_LOAD).facts, warehouse
    )


def run_feed_to_market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid feed row into a new warehouse, and return each region's sales and market share."""
    warehouse = Warehouse.scratch(spark)
    load_sales(read_feed(spark, data_dir), warehouse, FULL_LOAD)
    refresh_market_performance(warehouse)
    return publish_view(warehouse, MARKET_PENETRATION)


def run_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each stage of the default load would read, retain or insert."""
    return dry_run(read_feed(spark, data_dir), read_dimensions(spark, data_dir))
