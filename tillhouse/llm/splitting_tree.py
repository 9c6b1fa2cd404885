"""Allocation of exact quotas to equal-sized shards, with the same distribution as a uniform random shuffle.

Each tree node orders its items by group and assigns a uniform sample of them to its left child, so the per-group
counts are multivariate hypergeometric. The sample is drawn by recursively bisecting the item range, with one
univariate draw per split. Each draw is seeded by its position, so all groups compute the same result without
exchanging data. The whole tree can therefore be built from column expressions over one row per node and group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_STAGE = 6


def _uniform(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def _state(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def sample_hypergeometric(
    total: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of ``marked`` items in ``draws`` draws without replacement from ``total`` items.

    Expects ``draws`` to be about half of ``total``. Uses single-pass weighted reservoir sampling over the
    outcomes. By Hoeffding's inequality, the truncated tails have a combined probability below 1e-13.
    """
    mean = marked.cast("double") * draws / total
    margin = 4 * F.sqrt(F.least(marked, total - marked, draws, total - draws))
    min_count = F.greatest(F.lit(0), marked + draws - total, F.floor(mean - margin))
    max_count = F.least(marked, draws, F.ceil(mean + margin))

    def update_reservoir(acc: Column, count: Column) -> Column:
        cum_weight = acc["so_far"] + acc["weight"]
        pmf_ratio = (
            (marked - count)
            / (count + 1)
            * (draws - count)
            / (total - marked - draws + count + 1)
        )
        choice = F.when(
            _uniform(seed, count) * cum_weight < acc["weight"], count
        ).otherwise(acc["choice"])
        return _state(
            weight=acc["weight"] * pmf_ratio, so_far=cum_weight, choice=choice
        )

    initial_state = _state(weight=F.lit(1.0), so_far=F.lit(0.0), choice=min_count)
    return F.aggregate(
        F.sequence(min_count, max_count), initial_state, update_reservoir
    )["choice"]


def _count_marked_before(
    position: Column, total: Column, marked: Column, seed: Column
) -> Column:
    """Count the marked items before ``position`` when ``marked`` of ``total`` items are chosen at random."""

    def bisect_segment(segment: Column, _: Column) -> Column:
        start, size, marked_inside, marked_before = (
            segment[name] for name in ("start", "size", "inside", "before")
        )
        half = F.shiftright(size, 1)

        def descend(_: Column, marked_left: Column) -> Column:
            left = _state(
                start=start, size=half, inside=marked_left, before=marked_before
            )
            right = _state(
                start=start + half,
                size=size - half,
                inside=marked_inside - marked_left,
                before=marked_before + marked_left,
            )
            return F.when(position < start + half, left).otherwise(right)

        # Aggregating over a one-element array binds the sample to a variable, so it is evaluated only once.
        sample = F.array(
            sample_hypergeometric(
                size, marked_inside, half, F.xxhash64(seed, start, size)
            )
        )
        return F.when(position == start, segment).otherwise(
            F.aggregate(sample, segment, descend)
        )

    zero = F.lit(0).cast("long")
    initial_state = _state(start=zero, size=total, inside=marked, before=zero)
    levels = F.sequence(F.lit(0), F.ceil(F.log2(total)))
    return F.when(position == total, marked).otherwise(
        F.aggregate(levels, initial_state, bisect_segment)["before"]
    )


def split_quotas(
    quotas: DataFrame, total: int, num_shards: int, seed: int
) -> DataFrame:
    """Distribute the item groups [``first``, ``first`` + ``quota``), which partition [0, ``total``), across shards.

    Returns (shard, first, quota): disjoint ranges that cover each group. Shard sizes differ by at most one.
    """
    low, high, start, end, first = map(F.col, ("low", "high", "start", "end", "first"))
    middle = F.shiftright(low + high + 1, 1)

    def shard_offset(shard: Column) -> Column:
        return shard * (total // num_shards) + F.least(shard, F.lit(total % num_shards))

    sizes = {
        "size": shard_offset(high) - shard_offset(low),
        "half": shard_offset(middle) - shard_offset(low),
    }
    node_seed = F.xxhash64(F.lit(seed), low, high)
    left_bounds = F.transform(
        F.array(start, end),
        lambda pos: _count_marked_before(pos, F.col("size"), F.col("half"), node_seed),
    )
    left_start = F.col("early")[0]
    left_end = F.col("early")[1]
    children = F.array(
        _state(low=low, high=middle, start=left_start, end=left_end, first=first),
        _state(
            low=middle,
            high=high,
            start=start - left_start,
            end=end - left_end,
            first=first + left_end - left_start,
        ),
    )
    root_bounds = {"low": F.lit(0).cast("long"), "high": F.lit(num_shards).cast("long")}
    nodes = quotas.withColumns(
        root_bounds | {"start": first, "end": first + F.col("quota")}
    ).filter(start < end)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumns(sizes)
            .withColumn("early", left_bounds)
            .select(F.inline(children))
            .filter(start < end)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "low", "first"
            )
    return nodes.select(
        low.cast("int").alias("shard"), "first", (end - start).alias("quota")
    )
