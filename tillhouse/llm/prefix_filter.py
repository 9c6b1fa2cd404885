"""Candidate generation for a Jaccard similarity join, using prefix and positional filtering (Xiao et al., 2008).

With each set's shingles sorted rarest first, the overlap of two sets is bounded by the shorter of their suffixes
from the first shared shingle. This gives each entry a ``reach``: the size of the largest set it could match if
its shingle were the first shared one. Pairs that share only boilerplate are pruned, since it sorts last.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import enrich
from tillhouse.runtime import stage_to_parquet

# Long posting lists are tiled to limit skew. Each tile has about this many entries on each side of the join.
TILE_ENTRIES = 1024


def build_prefix_index(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build an inverted index of (shingle, doc_id, size, reach) prefix entries from (doc_id, shingles) rows.

    Each entry includes its posting list's ``leader``: the set with the largest reach - size, the likeliest match.
    """
    sized_sets = shingle_sets.withColumns(
        {"version": F.hash("shingles"), "size": F.size("shingles").cast("long")}
    )
    shingles = sized_sets.select(
        "doc_id", "version", "size", F.explode("shingles").alias("shingle")
    )
    doc_freqs = stage_to_parquet(
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("holders"), "shingle"
    )
    entries = stage_to_parquet(
        enrich(shingles, "doc_id", [(doc_freqs, ["shingle"])])
        .dropna(subset=["holders"])
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * F.col("rest") >= threshold_pct * F.col("size"))
        .select(
            "shingle",
            "doc_id",
            "size",
            F.expr(f"rest * {100 + threshold_pct} div {threshold_pct} - size").alias(
                "reach"
            ),
        )
    )
    posting_stats = entries.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min_by("doc_id", F.struct(F.col("size") - F.col("reach"), "doc_id")).alias(
            "leader"
        ),
    )
    with_stats = enrich(
        entries, "doc_id", [(stage_to_parquet(posting_stats), ["shingle"])]
    )
    can_match = (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_reach")
    )
    return stage_to_parquet(
        with_stats.filter(can_match).select(*entries.columns, "leader")
    )


def _canonical_pair(first_col: str, second_col: str) -> list[Column]:
    return [
        F.least(first_col, second_col).alias("left"),
        F.greatest(first_col, second_col).alias("right"),
    ]


def find_leader_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set with the leader of the posting list where its reach is highest, excluding self-pairs."""
    non_leaders = entries.filter(F.col("doc_id") != F.col("leader"))
    best_leaders = non_leaders.groupBy("doc_id").agg(
        F.max_by("leader", F.struct("reach", "leader")).alias("leader")
    )
    return best_leaders.select(_canonical_pair("doc_id", "leader"))


def find_unconnected_pairs(
    entries: DataFrame, tile_entries: int = TILE_ENTRIES
) -> DataFrame:
    """Return candidate pairs across connected components, given ``component`` and ``leader_component`` per entry.

    Every such pair has a set outside the leader's component, so single-component posting lists are skipped.
    """
    is_outside_leader_component = F.col("component") != F.col("leader_component")
    tile_counts = entries.groupBy("shingle").agg(
        F.ceil(F.count_if(is_outside_leader_component) / tile_entries).alias("rows"),
        F.ceil(F.count("*") / tile_entries).alias("columns"),
    )
    tiled = enrich(
        entries,
        "doc_id",
        [(stage_to_parquet(tile_counts.filter(F.col("rows") > 0)), ["shingle"])],
    ).dropna(subset=["rows"])

    def add_salt(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
        df = df.withColumn(salt_col, F.pmod(F.xxhash64("doc_id"), F.col(salt_col)))
        return df.withColumn(
            replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        )

    left = add_salt(tiled.filter(is_outside_leader_component), "rows", "columns")
    right = add_salt(tiled, "columns", "rows")
    joined = left.alias("a").join(right.alias("b"), ["shingle", "rows", "columns"])
    candidates = joined.filter(
        "a.component <> b.component and a.size <= b.reach and b.size <= a.reach"
    )
    return candidates.select(_canonical_pair("a.doc_id", "b.doc_id"))
