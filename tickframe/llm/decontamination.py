"""Detect documents that contain a benchmark item, even reordered or fragmented, using greedy string tiling.

Every tile contains a seed: an n-gram of ``min_match`` tokens shared by the document and the item. An equi-join on seeds
gives an upper bound on each document's coverage of each item, and only pairs that could reach the threshold are tiled.
A size-capped bitmap filters out nearly all corpus seeds before that join. It has no false negatives, so results are
exact for a benchmark of any size.

Items that largely consist of the same instruction are tiled once, as a template (see
``tickframe.llm.benchmark_index``). Only ``benchmark_matches`` expands a template into its member items; the report
just counts them, and the filter doesn't need them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import documents
from tickframe.llm.arrays import Lists, rebatch_by_size, window_hashes
from tickframe.llm.benchmark_index import (
    BenchmarkIndex,
    TilingParams,
    covered_positions,
    index_benchmark,
    pattern_hashes,
    token_hashes,
)
from tickframe.llm.scratch import Scratch, stored
from tickframe.llm.tiling import greedy_tiles
from tickframe.llm.versions import Versions
from tickframe.runtime import share, repartition_small_scan

# Bitmap size in bits per benchmark seed, capped at 32 MB in total.
_BITS_PER_SEED, _MAX_BITS = 1024, 1 << 28
# Maximum number of patterns batched into one row per document, to avoid duplicating its text for each pattern.
_ITEMS_PER_ROW = 500
_TILE = pa.struct(
    [("item_start", pa.int64()), ("doc_start", pa.int64()), ("length", pa.int64())]
)
_MEETS_MIN_COVERAGE = "n_covered >= n_needed"
_MATCH_COLUMNS = (
    "document",
    "item",
    "item_id",
    "n_ids",
    "n_covered / n_tokens AS coverage",
    "tiles",
)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, params: TilingParams = TilingParams()
) -> DataFrame:
    """Return one row per ``document`` key and contaminating ``item_id``, with its ``coverage`` and ``tiles``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tokens are lowercased runs of letters and digits, or
    single Chinese and Japanese characters. Tile positions are zero-based token indices. Texts are never truncated.
    Null texts and texts with fewer than ``min_match`` tokens match nothing. Null ids are treated like any other id,
    duplicate rows count once, and the result is empty if either input is empty.
    """
    with Scratch(docs.sparkSession, "tiling") as scratch:
        return stored(
            _Tilings(docs, benchmark, params, scratch).every_match(),
            "benchmark-matches",
        )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, params: TilingParams = TilingParams()
) -> DataFrame:
    """Return each input row's ``contaminated`` flag, number of matching items and highest-coverage match.

    Ties in coverage go to the lowest ``item_id``. Edge cases are handled as in ``benchmark_matches``.
    """
    return (
        docs.select(documents.document_key())
        .join(_find_contaminated(docs, benchmark, params), "document", "left")
        .select(
            "document.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            "best.coverage",
            "best.tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    params: TilingParams = TilingParams(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows of ``docs`` that are contaminated by any item of ``benchmark``.

    If ``originals`` (the documents before line removal) is given, a shortened row is also dropped when its original
    text, as resolved by ``Versions``, is contaminated.
    """
    if originals is None:
        return documents.without(docs, _find_contaminated(docs, benchmark, params))
    versions = Versions(docs, originals)
    contaminated_keys = versions.as_current(
        _find_contaminated(versions.texts, benchmark, params).select("document")
    )
    return documents.without(docs, stored(contaminated_keys, "contaminated-rows"))


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, params: TilingParams
) -> DataFrame:
    """Return each contaminated ``document`` with its match count (``n_items``) and ``best`` match."""
    sort_key = F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    with Scratch(docs.sparkSession, "tiling") as scratch:
        matches = (
            _Tilings(docs, benchmark, params, scratch)
            .leading_matches()
            .groupBy("document")
        )
        return stored(
            matches.agg(F.sum("n_ids").alias("n_items"), F.min(sort_key).alias("best")),
            "contaminated",
        )


class _Tilings:
    """Results of tiling documents against items and templates. A member's own tiles override its template's."""

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        params: TilingParams,
        scratch: Scratch,
    ):
        self._index = index_benchmark(benchmark, params, scratch)
        texts = repartition_small_scan(
            docs.select(documents.document_key(), documents.text())
        )
        candidates = scratch.keep(_find_candidates(texts, self._index, params))
        tiled = scratch.keep(_tiled(texts, candidates, self._index.patterns, params))
        self._of_items = (
            tiled.where("NOT is_template")
            .drop("is_template")
            .withColumnRenamed("pattern", "item")
        )
        self._of_templates = (
            tiled.where("is_template")
            .drop("is_template")
            .withColumnRenamed("pattern", "template")
        )

    def every_match(self) -> DataFrame:
        """Return one row per document and contaminating ``item_id``."""
        members = self._of_templates.join(self._index.members, "template")
        matches = self._with_own_matches(
            members.join(self._of_items, ["document", "item"], "left_anti")
        )
        return (
            matches.drop("item_id")
            .join(self._index.ids, "item")
            .select("document", "item_id", "coverage", "tiles")
        )

    def leading_matches(self) -> DataFrame:
        """Return representative matches. Each row is the best of a group of ``n_ids`` matches for one document."""
        members = self._index.members
        join_keys = ["document", "template"]
        template_stats = (
            members.groupBy("template", "n_needed")
            .agg(F.min("rank").alias("rank"), F.sum("n_ids").alias("n_ids"))
            .groupBy("template")
            .agg(
                F.min("rank").alias("first"),
                F.collect_list(F.struct("n_needed", "n_ids")).alias("sizes"),
            )
        )
        # Directly tiled members matched on a rare seed, so the document length bounds the size of the collected list.
        overrides = (
            self._of_items.select("document", "item")
            .join(members, "item")
            .join(self._of_templates, join_keys)
            .where(_MEETS_MIN_COVERAGE)
            .groupBy(*join_keys)
            .agg(F.collect_list("rank").alias("taken"), F.sum("n_ids").alias("n_taken"))
        )
        n_matched_sql = "aggregate(sizes, 0L, (n, some) -> n + if(n_covered >= some.n_needed, some.n_ids, 0))"
        return self._with_own_matches(
            self._of_templates.join(overrides, join_keys, "left")
            .join(template_stats, "template")
            .withColumn("taken", F.expr("coalesce(taken, array())"))
            .withColumn(
                "rank",
                F.expr(
                    "array_min(array_except(sequence(first, first + size(taken)), taken))"
                ),
            )
            .withColumn("n_ids", F.expr(f"{n_matched_sql} - zeroifnull(n_taken)"))
            .join(members.drop("n_ids"), ["template", "rank"])
        )

    def _with_own_matches(self, template_tilings: DataFrame) -> DataFrame:
        """Union the matches that members inherit from their template with the matches of directly tiled items."""

        def remap_item_start(tile: Column) -> Column:
            return tile.withField(
                "item_start", F.get("layout", tile["item_start"].cast("int"))
            )

        inherited = template_tilings.where(_MEETS_MIN_COVERAGE).withColumn(
            "tiles", F.transform("tiles", remap_item_start)
        )
        direct = self._of_items.join(self._index.items, "item").where(
            _MEETS_MIN_COVERAGE
        )
        return inherited.selectExpr(*_MATCH_COLUMNS).union(
            direct.selectExpr(*_MATCH_COLUMNS)
        )


def _find_candidates(
    texts: DataFrame, index: BenchmarkIndex, params: TilingParams
) -> DataFrame:
    """Return the (``document``, ``pattern``) pairs whose shared seeds could reach the coverage threshold.

    For a template member, the boilerplate tokens assumed to match are capped at the document's seed coverage of the
    template.
    """
    is_template = F.col("pattern").eqNullSafe(F.col("template"))
    template_coverage = F.max(F.when(is_template, F.col("n_seeded")).otherwise(0))
    return (
        _document_seeds(texts, _build_seed_bitmap(index.seeds, index.n_seeds), params)
        .join(index.seeds, "seed")
        .groupBy("document", "pattern", "template", "n_needed", "n_granted")
        .agg(F.size(covered_positions()).alias("n_seeded"))
        .where(is_template | F.expr("n_seeded + n_granted >= n_needed"))
        .withColumn(
            "of_template",
            template_coverage.over(Window.partitionBy("document", "template")),
        )
        .where(
            "template IS NULL OR n_seeded + least(n_granted, of_template) >= n_needed"
        )
        .select("document", "pattern", is_template.alias("is_template"))
    )


def _build_seed_bitmap(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by each seed's low bits."""
    n_words = min(_BITS_PER_SEED << n_seeds.bit_length(), _MAX_BITS) // 64
    nonzero_words = (
        seeds.groupBy(F.shiftright("seed", 6).bitwiseAND(n_words - 1).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(seed & 63 AS int))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _document_seeds(
    texts: DataFrame, bitmap: np.ndarray, params: TilingParams
) -> DataFrame:
    """Return each document's distinct seeds that pass the bitmap filter."""
    shared_bitmap = share(texts.sparkSession, bitmap)

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap_words = shared_bitmap.value
        for batch in rebatch_by_size(batches, "text"):
            windows = window_hashes(token_hashes(batch["text"]), params.min_match)
            seeds = windows.values.view(np.int64)
            in_bitmap = (
                bitmap_words[(seeds >> 6) & (len(bitmap_words) - 1)] >> (seeds & 63)
            ) & 1
            hits = Lists(seeds, windows.offsets).where(in_bitmap).distinct()
            yield pa.record_batch(
                {"document": batch["document"].take(hits.rows), "seed": hits.values}
            )

    return texts.mapInArrow(
        generate_seeds, f"document {documents.KEY_TYPE}, seed bigint"
    )


def _tiled(
    texts: DataFrame, candidates: DataFrame, patterns: DataFrame, params: TilingParams
) -> DataFrame:
    """Tile each candidate pair, adding its ``tiles`` and the number of tokens that they cover."""

    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            pairs, rows = (
                batch["patterns"].flatten(),
                batch["patterns"].value_parent_indices().to_numpy(),
            )
            doc_tokens, pattern_tokens = token_hashes(batch["text"]), pattern_hashes(
                pairs.field("tokens")
            )
            tiles = [
                greedy_tiles(
                    pattern_tokens.row(i), doc_tokens.row(row), params.min_match
                )
                for i, row in enumerate(rows)
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"].take(rows),
                    "pattern": pairs.field("pattern"),
                    "is_template": pairs.field("is_template"),
                    "n_covered": [
                        sum(tile.length for tile in pair_tiles) for pair_tiles in tiles
                    ],
                    "tiles": pa.array(tiles, pa.list_(_TILE)),
                }
            )

    patterns_by_doc = (
        candidates.join(patterns, "pattern")
        .withColumn(
            "number",
            F.row_number().over(Window.partitionBy("document").orderBy("pattern")),
        )
        .groupBy("document", F.floor(F.col("number") / _ITEMS_PER_ROW))
        .agg(
            F.collect_list(F.struct("pattern", "is_template", "tokens")).alias(
                "patterns"
            )
        )
        .select("document", "patterns")
    )
    tiles_type = "array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"
    schema = f"document {documents.KEY_TYPE}, pattern string, is_template boolean, n_covered bigint, tiles {tiles_type}"
    candidate_texts, _ = documents.split_by_candidate_keys(texts, candidates)
    tiled = candidate_texts.join(
        documents.hint_sort_merge_join(patterns_by_doc), "document"
    ).mapInArrow(compute_tiles, schema)
    return tiled.dropDuplicates(["document", "pattern"])
