"""Compute exact connected components from buckets of candidate sets, without an all-pairs comparison per bucket.

1. Compare each set with the most central set across its buckets. This links most of a near-duplicate cluster.
2. In buckets that still contain multiple components, compare each member with an origin: the most central set of the
   largest component. A set's residual is its symmetric difference with the origin, and two sets have the same
   symmetric difference as their residuals. A set that doesn't match the origin can only link with a set whose residual
   largely overlaps its own. Members are therefore re-bucketed by ``tickframe.llm.traits``, which ignores the text
   they all share. If no component is dominant, as with documents generated from a template, the origin is the empty set.
3. In the new buckets, sample a growing number of pivots from outside the largest component. Compare each pivot with
   the members of other components, then drop it. Repeat until no bucket contains multiple components.

No link that would merge two components is missed. Step 3 is quadratic only for sets that don't link, but share so
many rare differences from the origin that splitting their buckets doesn't separate them.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.parity import JaccardParams
from tickframe.llm.scratch import Scratch
from tickframe.llm.traits import slack, trait_buckets

_PIVOT_GROWTH = 16
# A bucket's largest component is dominant if it reaches this member count or this fraction of the bucket.
_ORIGIN_MEMBERS, _ORIGIN_SHARE = 16, 1 / 8
_EMPTY_SET = -1
_PAIR_COLUMNS = ("member_id", "pivot_id")


def link_buckets(
    members: DataFrame, sets: DataFrame, params: JaccardParams, scratch: Scratch
) -> DataFrame:
    """Return the ``connected_components`` of all links between sets that share a bucket.

    ``members`` has ``key``, ``set_id`` and ``centrality``; ``sets`` has ``set_id``, ``n_shingles``, ``shingles`` and
    the folded ``sketch``.
    """

    def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
        links, n_links = scratch.keep_and_count(links.select(*_PAIR_COLUMNS))
        return (
            connected_components(links.union(components), scratch)
            if n_links
            else components
        )

    members = scratch.keep(
        members.join(scratch.keep(_select_bucket_centres(members)), "key")
    )
    centre_pairs = (
        members.where("set_id != centre.set_id")
        .groupBy("set_id")
        .agg(F.max("centre")["set_id"])
        .toDF(*_PAIR_COLUMNS)
    )
    components = merge_components(
        centre_pairs.limit(0).toDF("set_id", "component_id"),
        _verify_pairs(centre_pairs, sets, params),
    )

    residuals, n_residuals = scratch.keep_and_count(
        _residuals(_with_component_ids(members, components), sets, params, scratch)
    )
    if n_residuals == 0:
        return components
    origin_links = residuals.where("origin_slack >= 0 AND is_outside").select(
        "set_id", "origin_id"
    )
    components = merge_components(components, origin_links.toDF(*_PAIR_COLUMNS))
    members, n_members = scratch.keep_and_count(
        trait_buckets(residuals, params, scratch)
    )
    if n_members == 0:
        return components

    for iteration in itertools.count(1):
        members = _with_component_ids(members, components)
        buckets, n_buckets = scratch.keep_and_count(
            _find_unresolved_buckets(members, "slack").where("highest >= 0")
        )
        if n_buckets == 0:
            return components
        uniform_hash = (
            F.pmod(F.xxhash64("set_id", F.lit(iteration)), F.lit(2**40)) / 2**40
        )
        is_pivot = (F.col("component_id") != F.col("largest")) & (
            uniform_hash * F.col("n_outside") < _PIVOT_GROWTH**iteration
        )
        candidates = members.join(buckets, "key").where("slack + highest >= 0")
        members = scratch.keep(
            candidates.select(*members.columns, is_pivot.alias("is_pivot"))
        )
        components = merge_components(
            components, _verify_pairs(_pivot_pairs(members), sets, params)
        )
        members = members.where("NOT is_pivot").drop("is_pivot", "component_id")


def _most_central() -> Column:
    return F.max(F.struct("centrality", "set_id"))


def _select_bucket_centres(members: DataFrame) -> DataFrame:
    """Return each bucket's ``centre``, deduplicating buckets with identical members."""
    return (
        members.groupBy("key")
        .agg(
            _most_central().alias("centre"),
            F.bit_xor(F.xxhash64("set_id")).alias("membership"),
        )
        .groupBy("centre", "membership")
        .agg(F.min("key").alias("key"))
        .drop("membership")
    )


def _with_component_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "set_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "set_id")
    )


def _find_unresolved_buckets(members: DataFrame, score_col: str) -> DataFrame:
    """Return multi-component buckets with their ``largest`` component, counts in and outside it, and ``highest`` score."""
    return (
        members.groupBy("key", "component_id")
        .agg(F.count("*").alias("n"), F.max(score_col).alias("highest"))
        .groupBy("key")
        .agg(
            F.max(F.struct("n", "highest", "component_id"))["component_id"].alias(
                "largest"
            ),
            F.max("n").alias("n_inside"),
            (F.sum("n") - F.max("n")).alias("n_outside"),
            F.max("highest").alias("highest"),
        )
        .where("n_outside > 0")
    )


def _residuals(
    members: DataFrame, sets: DataFrame, params: JaccardParams, scratch: Scratch
) -> DataFrame:
    """Compute a residual per member and origin in unresolved buckets. Members that match an origin join its component."""
    origins = scratch.keep(
        members.groupBy(F.col("component_id").alias("largest")).agg(
            _most_central()["set_id"].alias("pivot_id")
        )
    )
    is_dominant = f"n_inside >= least({_ORIGIN_MEMBERS}, {_ORIGIN_SHARE} * (n_inside + n_outside))"
    pairs = (
        members.join(
            scratch.keep(_find_unresolved_buckets(members, "centrality")), "key"
        )
        .selectExpr(
            "set_id AS member_id",
            "component_id",
            f"if({is_dominant}, largest, NULL) AS largest",
        )
        .distinct()
        .join(origins, "largest", "left")
    )
    member_shingles = F.col("of_member")
    origin_shingles = F.expr("coalesce(of_pivot, array())")
    origin_slack = slack(
        F.col("member_size") + F.col("pivot_size"), F.size("residual"), params
    )
    return (
        _join_pair_sets(pairs, sets, "shingles")
        .fillna({"pivot_id": _EMPTY_SET, "pivot_size": 0})
        .withColumn(
            "residual",
            F.concat(
                F.array_except(member_shingles, origin_shingles),
                F.array_except(origin_shingles, member_shingles),
            ),
        )
        .withColumns(
            {
                "origin_slack": origin_slack,
                "is_outside": F.expr("component_id != largest"),
            }
        )
        .withColumn(
            "component_id", F.expr("if(origin_slack >= 0, largest, component_id)")
        )
        .withColumnsRenamed({"member_id": "set_id", "member_size": "n_shingles"})
        .withColumnsRenamed({"pivot_id": "origin_id", "pivot_size": "origin_size"})
        .drop("largest", "of_member", "of_pivot")
    )


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Return distinct member-pivot pairs from different components that pass the size and slack filters."""
    return (
        members.alias("member")
        .join(members.where("is_pivot").alias("pivot"), "key")
        .where(F.col("pivot.component_id") != F.col("member.component_id"))
        .where(
            ~F.col("member.is_pivot") | (F.col("pivot.set_id") < F.col("member.set_id"))
        )
        .where(F.col("pivot.slack") + F.col("member.slack") >= 0)
        .where(F.col("pivot.n_shingles") <= F.col("member.max_partner"))
        .where(F.col("member.n_shingles") <= F.col("pivot.max_partner"))
        .select("member.set_id", "pivot.set_id")
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, value_col: str) -> DataFrame:
    """Add both sets' sizes and values. Join the pivot last so Spark can detect and split skew from hot pivots."""
    values = sets.select("set_id", "n_shingles", value_col)
    with_member = pairs.join(
        values.toDF("member_id", "member_size", "of_member"), "member_id"
    )
    return with_member.join(
        values.toDF("pivot_id", "pivot_size", "of_pivot"), "pivot_id", "left"
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, params: JaccardParams
) -> DataFrame:
    """Return pairs that meet the Jaccard threshold, prefiltering on sketch distance before comparing shingles."""
    total_size = F.col("member_size") + F.col("pivot_size")
    left = F.col("of_member")
    right = F.col("of_pivot")
    distances = {
        "sketch": _hamming_distance(left, right),
        "shingles": total_size - 2 * F.size(F.array_intersect(left, right)),
    }
    for value_col, distance in distances.items():
        pairs = (
            _join_pair_sets(pairs, sets, value_col)
            .where(slack(total_size, distance, params) >= 0)
            .select(*_PAIR_COLUMNS)
        )
    return pairs


def _hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two folded sketches from the same or adjacent size bands."""

    def fold_to_match(sketch: Column, target: Column) -> Column:
        halves = F.slice(sketch, 1, F.size(target)), F.slice(
            sketch, F.size(target) + 1, F.size(target)
        )
        return F.when(
            F.size(sketch) > F.size(target),
            F.zip_with(*halves, lambda a, b: a.bitwiseXOR(b)),
        ).otherwise(sketch)

    bit_counts = F.zip_with(
        fold_to_match(left, right),
        fold_to_match(right, left),
        lambda a, b: F.bit_count(a.bitwiseXOR(b)),
    )
    return F.aggregate(
        bit_counts, F.lit(0).cast("long"), lambda total, n_bits: total + n_bits
    )
