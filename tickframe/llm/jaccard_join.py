"""Group near-duplicates with an exact Jaccard self-join on word shingles, using ``tickframe.llm.parity`` sketches.

1. Assign an id to each distinct shingle set, and pick the document with the smallest id as its representative.
2. Count the blocks that are unique to each document in one aggregation. A document with more unique blocks than the
   maximum allowed set difference has no match. This prunes most of a corpus; shingles are stored only for the rest.
3. Bucket the remaining sets by their rarest blocks, using enough blocks that every matching pair shares a bucket.
4. Verify the buckets with ``tickframe.llm.linking``, without materializing their pairs.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import documents, parity
from tickframe.llm.arrays import Lists, rebatch_by_size
from tickframe.llm.linking import link_buckets
from tickframe.llm.parity import JaccardParams
from tickframe.llm.scratch import Scratch, stored
from tickframe.llm.versions import Versions
from tickframe.runtime import repartition_small_scan

_SIZES_SCHEMA = "n_shingles bigint, max_difference map<bigint, bigint>"


def near_duplicate_groups(
    docs: DataFrame, params: JaccardParams = JaccardParams()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Texts are split into words on ASCII whitespace, with A to Z lowercased, and are never truncated. A text shorter than
    one shingle gets a single shingle of all its words. A null or blank text has no shingles and matches nothing. A row
    with a null id matches nothing and has no component. Duplicate rows get identical results. Different texts with the
    same id are matched as separate documents. Empty input gives an empty result.
    """
    return _assign_groups(docs, params).select(
        "document.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    params: JaccardParams = JaccardParams(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the smallest id, breaking ties by smallest text hash.

    Rows with a null id are always kept. If ``originals`` (the documents before line removal) is given, a shortened row
    also belongs to the group of its original text, as resolved by ``Versions``, and is kept only if it ranks first in
    both groups.
    """
    groups = (
        _assign_groups(docs, params)
        if originals is None
        else _assign_version_groups(Versions(docs, originals), params)
    )
    key_counts = groups.where(_has_id()).groupBy("document", "first").count()
    duplicates = stored(key_counts.where("first != document OR count > 1"), "copies")
    keys_to_drop = documents.hint_sort_merge_join(
        duplicates.where("first != document").select("document")
    )
    keyed_docs = documents.with_document_key(docs)
    candidates, non_candidates = documents.split_by_candidate_keys(
        keyed_docs.where(_has_id()), duplicates
    )
    deduplicated = candidates.join(
        keys_to_drop, "document", "left_anti"
    ).dropDuplicates(["document"])
    return (
        non_candidates.unionByName(deduplicated)
        .unionByName(keyed_docs.where(~_has_id()))
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, params: JaccardParams) -> DataFrame:
    """Return each input row's ``document`` key, ``n_shingles`` and ``first``, the smallest key in its group."""
    texts = repartition_small_scan(
        docs.select(documents.document_key(), documents.text())
    )
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        profiles = scratch.keep(_compute_set_profiles(texts, params))
        representatives = scratch.keep(_select_representatives(profiles))
        candidates = scratch.keep(_filter_candidates(texts, representatives, params))
        prefiltered, _ = documents.split_by_candidate_keys(texts, candidates)
        candidate_texts = prefiltered.join(
            documents.hint_sort_merge_join(candidates), "document"
        ).dropDuplicates(["document"])
        sets = scratch.keep(_build_set_signatures(candidate_texts, params))
        components = link_buckets(
            scratch.keep(_bucket_members(sets, scratch)), sets, params, scratch
        )

        grouped = profiles.join(
            _first_documents(representatives, components, scratch), "digest", "left"
        )
        group_key = F.when(_has_id(), F.coalesce("first", "document")).alias("first")
        return stored(grouped.select("document", "n_shingles", group_key), "groups")


def _assign_version_groups(versions: Versions, params: JaccardParams) -> DataFrame:
    """For each version with an id, return its row's ``document`` key and its group's smallest such key (``first``)."""
    groups = (
        _assign_groups(versions.texts, params)
        .where(_has_id())
        .select("document", F.col("first").alias("group"))
    )
    members = versions.as_current(groups)
    min_keys = stored(
        members.groupBy("group").agg(F.min("document").alias("first")), "group-firsts"
    )
    return members.join(documents.hint_sort_merge_join(min_keys), "group")


def _has_id() -> Column:
    return F.col("document.doc_id").isNotNull()


def _band() -> Column:
    return F.col("key").bitwiseAND(parity.BAND_MASK)


def _map_sets(
    texts: DataFrame,
    params: JaccardParams,
    schema: str,
    build_columns: Callable[[pa.RecordBatch, Lists], dict],
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            yield pa.record_batch(
                build_columns(batch, parity.shingle_sets(batch["text"], params))
            )

    return texts.mapInArrow(map_batches, schema)


def _compute_set_profiles(texts: DataFrame, params: JaccardParams) -> DataFrame:
    """Compute each shingle set's size, its digest and, per band, its maximum difference from a matching set."""

    def build_columns(batch: pa.RecordBatch, sets: Lists) -> dict:
        return {
            "document": batch["document"],
            **_size_columns(sets, params),
            "digest": parity.set_digests(sets),
        }

    return _map_sets(
        texts,
        params,
        f"document {documents.KEY_TYPE}, {_SIZES_SCHEMA}, digest binary",
        build_columns,
    )


def _select_representatives(profiles: DataFrame) -> DataFrame:
    """Select each distinct set's smallest ``document`` and assign a ``set_id``, stable only once materialized."""
    return (
        profiles.where(_has_id() & (F.col("n_shingles") > 0))
        .groupBy("digest")
        .agg(
            F.min("document").alias("document"),
            F.any_value("max_difference").alias("max_difference"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _first_documents(
    representatives: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map each set's ``digest`` to ``first``, the smallest document key in its component."""
    component_id = F.coalesce("component_id", "set_id").alias("component_id")
    labelled = representatives.join(components, "set_id", "left").select(
        "digest", "document", component_id
    )
    min_keys = scratch.keep(
        labelled.groupBy("component_id").agg(F.min("document").alias("first"))
    )
    return labelled.join(min_keys, "component_id").select("digest", "first")


def _build_set_signatures(texts: DataFrame, params: JaccardParams) -> DataFrame:
    """Compute each set's full list of shingles, folded sketch and block keys."""

    def build_columns(batch: pa.RecordBatch, sets: Lists) -> dict:
        return {
            "set_id": batch["set_id"],
            **_size_columns(sets, params),
            "shingles": sets.to_list_array(),
            "sketch": parity.folded_sketches(sets, params).to_list_array(),
            "keys": parity.block_keys(sets, params).to_list_array(),
        }

    signature_schema = (
        "shingles array<bigint>, sketch array<bigint>, keys array<bigint>"
    )
    return _map_sets(
        texts,
        params,
        f"set_id bigint, {_SIZES_SCHEMA}, {signature_schema}",
        build_columns,
    )


def _size_columns(sets: Lists, params: JaccardParams) -> dict:
    is_member, bands, max_differences = map(
        np.column_stack, zip(*parity.size_bands(sets.sizes, params))
    )
    offsets = np.append(0, is_member.sum(axis=1).cumsum()).astype(np.int32)
    max_difference_by_band = pa.MapArray.from_arrays(
        offsets, bands[is_member], max_differences[is_member]
    )
    return {"n_shingles": sets.sizes, "max_difference": max_difference_by_band}


def _filter_candidates(
    texts: DataFrame, representatives: DataFrame, params: JaccardParams
) -> DataFrame:
    """Keep the ``representatives`` that share enough blocks with other documents, in any band, to possibly match.

    Blocks are counted by ``doc_id``, which is cheaper to shuffle than the full document key. The count is meaningless
    when several sets share an id, so all of those sets remain candidates.
    """

    def build_columns(batch: pa.RecordBatch, sets: Lists) -> dict:
        keys = parity.block_keys(sets, params)
        return {"key": keys.values, "doc_id": batch["doc_id"].take(keys.rows)}

    keys = _map_sets(
        texts.select("document.doc_id", "text"),
        params,
        "key bigint, doc_id bigint",
        build_columns,
    )
    singleton_keys = (
        keys.groupBy("key")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        .where("n = 1")
    )
    representatives = representatives.select("document.doc_id", "*")
    reused_ids = representatives.groupBy("doc_id").count().where("count > 1")
    counts = (
        singleton_keys.groupBy("doc_id", _band().alias("band"))
        .count()
        .join(reused_ids, "doc_id", "left_anti")
    )
    return (
        representatives.select(
            "doc_id",
            "document",
            "set_id",
            F.explode("max_difference").alias("band", "max_difference"),
        )
        .join(counts, ["doc_id", "band"], "left")
        .where(F.coalesce("count", F.lit(0)) <= F.col("max_difference"))
        .select("document", "set_id")
    )


def _bucket_members(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each set to the buckets of its rarest keys (prefix filtering), skipping keys that no other set has.

    The prefix always includes the rarest key that a matching pair shares. A set's ``centrality`` is the mean frequency
    of its keys, and is highest for the original that a group of near-duplicates derives from.
    """
    keys = sets.select("set_id", "max_difference", F.explode("keys").alias("key"))
    keys = keys.select(
        "set_id", "key", (F.col("max_difference")[_band()] + 1).alias("n_needed")
    )
    rank_window = Window.partitionBy("set_id", "band").orderBy("count", "key")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        keys.join(
            scratch.keep(keys.groupBy("key").count().where("count > 1")), "key", "left"
        )
        .withColumns({"count": F.coalesce("count", F.lit(1)), "band": _band()})
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "centrality": F.avg("count").over(unbounded_window),
            }
        )
        .where("rank <= n_needed AND count > 1")
        .select("key", "set_id", "centrality")
    )
