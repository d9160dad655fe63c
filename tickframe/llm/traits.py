"""Build candidate buckets by prefix filtering on set residuals, recursively splitting hot buckets.

The residuals against one origin form a *scope*. Shingles that occur in exactly the same sets of a scope are grouped
into one *trait*, such as the five that overlap a template slot. Each set's traits are sorted by ascending frequency,
and the set is assigned to each trait's bucket as long as it could still match a set that has none of the earlier ones.
A matching pair therefore shares the bucket of its rarest common trait, and all preceding traits are known to differ.

A hot bucket becomes a new scope over its members' remaining residuals and mismatch budgets. Its pairs then stay
candidates only if they share a second trait, then a third, and so on. The bucket's own trait is retained for pairs
that need no further one, so splitting loses no matches. A split that saves few comparisons is discarded.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.parity import JaccardParams
from tickframe.llm.scratch import Scratch

# A bucket is hot if it has at least this many candidate pairs per member.
_HOT_BUCKET_PAIRS = 4
# Below this many pairs across all hot buckets, comparing them is faster than running the jobs for another level.
_MIN_PAIRS_PER_LEVEL = 10_000
# Try a split only if it shuffles at most this many traits per pair and per member; otherwise comparing is cheaper.
_TRAITS_PER_PAIR, _TRAITS_PER_MEMBER = 8, 256
# Accept a split if at most this fraction of pairs remains, so the total cost is a small multiple of the first level's.
_MAX_REMAINING_FRACTION = 0.75

# A set's state in a scope. It has skipped ``n_unshared`` shingles, of which ``n_lost`` are its own, not the origin's.
_SET_COLUMNS = ("set_id", "component_id", "n_shingles", "max_unshared")
_PROGRESS_COLUMNS = ("n_unshared", "n_lost")


def slack(size: Column, difference: Column, params: JaccardParams) -> Column:
    """Return the Jaccard margin, non-negative iff two sets with this total size and symmetric difference match."""
    return (100 - params.min_percent) * size.cast("long") - (
        100 + params.min_percent
    ) * difference.cast("long")


def trait_buckets(
    residuals: DataFrame, params: JaccardParams, scratch: Scratch
) -> DataFrame:
    """Return (``key``, ``set_id``) bucket assignments such that matching sets in different components share a key.

    ``residuals`` has a set's ``set_id``, ``component_id`` and ``n_shingles``, the ``origin_id``, ``origin_size`` and
    ``origin_slack``, and the ``residual``, which lists the set's own shingles first. A matching pair shares a bucket
    in which their ``slack`` values sum to at least zero and neither set's size exceeds the other's ``max_partner``.
    """
    traits = _find_shared_traits(_explode_shingles(residuals, params), params, scratch)
    buckets, n_hot = scratch.keep_and_count(
        _find_mergeable_buckets(traits), F.col("is_crowded")
    )
    leaf_members = []
    while n_hot:
        hot_buckets = buckets.where("is_crowded")
        if hot_buckets.agg(F.sum("n_pairs")).first()[0] < _MIN_PAIRS_PER_LEVEL:
            break
        child_traits = _find_shared_traits(
            _remaining_traits(traits, hot_buckets), params, scratch
        )
        child_buckets = scratch.keep(_find_mergeable_buckets(child_traits))
        pair_counts = child_buckets.groupBy(F.col("scope").alias("key")).agg(
            F.sum("n_pairs").alias("n_after")
        )
        should_split = f"zeroifnull(n_after) <= {_MAX_REMAINING_FRACTION} * n_pairs"
        split_keys = scratch.keep(
            hot_buckets.join(pair_counts, "key", "left")
            .where(should_split)
            .select("key")
        )

        leaf_members.append(
            _filter_bucket_members(traits, buckets.join(split_keys, "key", "left_anti"))
        )
        buckets, n_hot = scratch.keep_and_count(
            child_buckets.join(split_keys.toDF("scope"), "scope"), F.col("is_crowded")
        )
        traits = child_traits
    members = reduce(
        DataFrame.union, leaf_members, _filter_bucket_members(traits, buckets)
    )
    return members.select("key", "set_id", "n_shingles", "slack", "max_partner")


def _explode_shingles(residuals: DataFrame, params: JaccardParams) -> DataFrame:
    """Explode each residual into one ``part`` row per shingle, with the set's mismatch budget ``max_unshared``.

    Two sets that both match the origin need no comparison. A set that matches it is therefore only paired with sets
    that don't, which must share about half its residual. A set that doesn't must share enough to offset its deficit.
    """
    n_residual = F.size("residual")
    size_delta = F.col("n_shingles") - F.col("origin_size")
    matched_budget = F.floor(
        (slack(size_delta, -n_residual, params) - 1) / (2 * (100 + params.min_percent))
    )
    unmatched_budget = n_residual + F.floor(F.col("origin_slack") / 200)
    max_unshared = F.when(F.col("origin_slack") >= 0, matched_budget).otherwise(
        unmatched_budget
    )
    return (
        residuals.withColumns(
            {"max_unshared": max_unshared, "n_own": (n_residual + size_delta) / 2}
        )
        .select(
            F.col("origin_id").alias("scope"),
            *_SET_COLUMNS,
            "n_own",
            F.posexplode("residual"),
        )
        .select(
            "scope",
            *_SET_COLUMNS,
            *(F.lit(0).alias(name) for name in _PROGRESS_COLUMNS),
            F.col("col").alias("part"),
            F.lit(1).alias("weight"),
            (F.col("pos") < F.col("n_own")).cast("int").alias("own_weight"),
        )
    )


def _remaining_traits(traits: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Return each hot bucket member's traits from the bucket's own trait onward, as the parts of a new scope."""
    members = _filter_bucket_members(traits, hot_buckets).select(
        "scope", *_SET_COLUMNS, *_PROGRESS_COLUMNS, "key", "n_left"
    )
    parts = traits.selectExpr(
        "scope", "set_id", "key AS part", "weight", "own_weight", "n_left AS from_end"
    )
    remaining = members.join(parts, ["scope", "set_id"]).where("from_end <= n_left")
    return remaining.select(
        F.col("key").alias("scope"),
        *_SET_COLUMNS,
        *_PROGRESS_COLUMNS,
        "part",
        "weight",
        "own_weight",
    )


def _find_shared_traits(
    parts: DataFrame, params: JaccardParams, scratch: Scratch
) -> DataFrame:
    """Return each set's shared traits with running mismatch counts, ``n_left`` and a prefix filter flag, ``enters``."""
    parts = parts.withColumn("part", F.xxhash64("scope", "part"))
    part_stats = parts.groupBy("part").agg(
        F.count("*").alias("n_holders"),
        F.bit_xor(F.xxhash64("scope", "set_id")).alias("key"),
        F.min("n_shingles").alias("smallest"),
    )
    frequency_window = Window.partitionBy("scope", "set_id").orderBy(
        F.asc_nulls_first("n_holders"), "key"
    )
    preceding_window = frequency_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_counts = {
        "n_unshared": F.col("n_unshared")
        + F.zeroifnull(F.sum("weight").over(preceding_window)),
        "n_lost": F.col("n_lost")
        + F.zeroifnull(F.sum("own_weight").over(preceding_window)),
        "n_left": F.count("*").over(full_window) - F.count("*").over(preceding_window),
    }
    max_partner = F.expr(
        f"(100 * n_shingles - {100 + params.min_percent} * n_lost) DIV {params.min_percent}"
    )
    return scratch.keep(
        parts.join(scratch.keep(part_stats.where("n_holders > 1")), "part", "left")
        .repartition("scope", "set_id")
        .groupBy(
            "scope", *_SET_COLUMNS, *_PROGRESS_COLUMNS, "n_holders", "key", "smallest"
        )
        .agg(F.sum("weight").alias("weight"), F.sum("own_weight").alias("own_weight"))
        .withColumns(running_counts)
        .where("key IS NOT NULL")
        .withColumns(
            {
                "slack": slack(F.col("n_shingles"), F.col("n_unshared"), params),
                "max_partner": max_partner,
            }
        )
        .withColumn(
            "enters", F.expr("n_unshared <= max_unshared AND smallest <= max_partner")
        )
        .drop("n_holders", "smallest")
    )


def _find_mergeable_buckets(traits: DataFrame) -> DataFrame:
    """Return the buckets in which components may still merge, with their cross-component pair count ``n_pairs``."""
    n, n_pairs, n_traits = (F.col(name) for name in ("n", "n_pairs", "n_traits"))
    is_splittable = n_traits <= F.least(
        _TRAITS_PER_PAIR * n_pairs, _TRAITS_PER_MEMBER * n
    )
    return (
        traits.where("enters")
        .groupBy("scope", "key", "component_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("n_left").alias("n_traits"),
            F.max("slack").alias("slack"),
        )
        .groupBy("scope", "key")
        .agg(
            F.sum(n).alias("n"),
            F.sum(n_traits).alias("n_traits"),
            ((F.sum(n) ** 2 - F.sum(n**2)) / 2).alias("n_pairs"),
            ((F.count("*") > 1) & (F.max("slack") >= 0)).alias("is_undecided"),
        )
        .where("is_undecided")
        .select(
            "scope",
            "key",
            "n_pairs",
            ((n_pairs >= _HOT_BUCKET_PAIRS * n) & is_splittable).alias("is_crowded"),
        )
    )


def _filter_bucket_members(traits: DataFrame, buckets: DataFrame) -> DataFrame:
    return traits.where("enters").join(buckets, "key", "left_semi")
