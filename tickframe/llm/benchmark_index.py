"""Index a benchmark for greedy string tiling: the patterns to match and the seeds (token n-grams) to look them up by.

Boilerplate, such as a shared instruction, would join many documents to many items, so its seeds are excluded from item
lookups. Candidate filtering assumes that those tokens match instead. If boilerplate alone could reach an item's
contamination threshold, it forms the item's *template*: the boilerplate tokens, with one gap marker replacing each
item-specific span between them. A document that has none of an item's other seeds gets the same tiles from the item as
from its template, so tiling the template once covers all such member items.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tickframe.llm import documents
from tickframe.llm.arrays import (
    Lists,
    rebatch_by_size,
    sizes_to_offsets,
    local_indices,
    raw_values,
    window_hashes,
    word_hashes,
)
from tickframe.llm.scratch import Scratch
from tickframe.operators.series import add_row_index
from tickframe.schemas import LONG

# A seed that occurs in more than this many items is treated as boilerplate.
_STOCK_PHRASE_ITEMS = 16
# Placeholder token hash that marks a gap in a template.
_GAP = 0
_IS_TOKEN_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class TilingParams:
    """Thresholds for tiling and contamination.

    A tile has at least ``min_match`` tokens. A document is contaminated if its tiles cover ``min_percent`` of an item.
    They must also cover ``min_tokens`` tokens, or all of a shorter item, so that one common phrase isn't enough.
    """

    min_match: int = 4
    min_percent: int = 50
    min_tokens: int = 10

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "min_match must be positive, and min_percent above 0 and at most 100"
            )


class BenchmarkIndex(NamedTuple):
    """Lookup tables for a benchmark. An ``item`` identifies a distinct text; a ``pattern`` is an item or a template.

    * ``ids``: maps each item to all of its ``item_id`` values.
    * ``items``: each item's lowest ``item_id``, ``n_ids``, ``n_tokens``, contamination threshold (``n_needed``) and
      ``template``, if any.
    * ``members``: the items that have a template, with the item position of each template token (``layout``) and a
      ``rank``. Ranks are consecutive within a template, starting with the member that its tiles cover best.
    * ``patterns``: the ``tokens`` of each pattern.
    * ``seeds``: the token positions (``places``) that each seed covers in a pattern, and the pattern's number of
      boilerplate tokens that are assumed to match (``n_granted``).
    """

    ids: DataFrame
    items: DataFrame
    members: DataFrame
    patterns: DataFrame
    seeds: DataFrame
    n_seeds: int


def index_benchmark(
    benchmark: DataFrame, params: TilingParams, scratch: Scratch
) -> BenchmarkIndex:
    """Build an index from rows of ``item_id`` and ``text``. The index is valid only while ``scratch`` is open."""
    ids = scratch.keep(
        benchmark.select(
            "item_id", F.md5(documents.text()).alias("item"), documents.text()
        ).distinct()
    )
    items = scratch.keep(_tokenize_items(ids, params))
    seeds = scratch.keep(
        _extract_seeds(items.withColumnRenamed("item", "pattern"), params)
    )
    frequent_seeds = scratch.keep(
        seeds.groupBy("seed").count().where(F.col("count") > _STOCK_PHRASE_ITEMS)
    )
    items = scratch.keep(
        _with_templates(items, seeds.join(frequent_seeds, "seed", "left_semi"))
    )

    templates = (
        items.where("template IS NOT NULL")
        .groupBy("template")
        .agg(
            F.min("n_needed").alias("n_needed"),
            F.any_value("template_tokens").alias("tokens"),
        )
        .withColumns({"pattern": F.col("template"), "n_granted": F.lit(0)})
    )
    patterns = scratch.keep(
        items.withColumnRenamed("item", "pattern")
        .select(*templates.columns)
        .union(templates)
    )
    lookup_seeds = seeds.join(frequent_seeds, "seed", "left_anti").unionByName(
        _extract_seeds(patterns.where("pattern = template"), params)
    )
    lookup_seeds, n_seeds = scratch.keep_and_count(
        lookup_seeds.join(patterns.drop("tokens"), "pattern")
    )

    items = items.drop("tokens", "template_tokens", "n_granted")
    members, _ = add_row_index(
        items.where("template IS NOT NULL"),
        ("template", "n_tokens", "item_id", "item"),
        "rank",
    )
    return BenchmarkIndex(
        ids.drop("text"),
        items,
        members,
        patterns.select("pattern", "tokens"),
        lookup_seeds,
        n_seeds,
    )


def token_hashes(texts: pa.Array) -> Lists:
    """Tokenize each text and return its token hashes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts),
        r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]",
        r" \1 ",
    )
    text_bytes = raw_values(normalized)
    return word_hashes(
        text_bytes,
        np.frombuffer(text_bytes.values.tobytes().translate(_IS_TOKEN_BYTE), bool),
    )


def pattern_hashes(tokens: pa.Array) -> Lists:
    """Convert a ``tokens`` column to the format that ``token_hashes`` returns."""
    return Lists(
        tokens.flatten().to_numpy().view(np.uint64),
        sizes_to_offsets(tokens.value_lengths().to_numpy()),
    )


def covered_positions() -> Column:
    """Aggregate the distinct positions covered by one pattern's seeds. The pattern length bounds the buffer size."""
    return F.array_distinct(F.flatten(F.collect_set("places")))


def _tokenize_items(ids: DataFrame, params: TilingParams) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "tokens", token_hashes(batch["text"]).to_list_array()
            )

    min_item_id = F.min(F.struct("item_id"))["item_id"].alias("item_id")
    texts = ids.groupBy("item", "text").agg(min_item_id, F.count("*").alias("n_ids"))
    schema = StructType(
        [*texts.drop("text").schema, StructField("tokens", ArrayType(LONG))]
    )
    min_coverage_sql = f"(n_tokens * {params.min_percent} + 99) DIV 100"
    return (
        texts.mapInArrow(tokenize, schema)
        .withColumn("n_tokens", F.size("tokens").cast("long"))
        .withColumn(
            "n_needed",
            F.expr(
                f"least(greatest({min_coverage_sql}, {params.min_tokens}), n_tokens)"
            ),
        )
    )


def _extract_seeds(patterns: DataFrame, params: TilingParams) -> DataFrame:
    """Return each pattern's distinct seeds, with the token positions (``places``) that they cover."""

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = window_hashes(pattern_hashes(batch["tokens"]), params.min_match)
            seed_columns = {
                "seed": seeds.values.view(np.int64),
                "start": local_indices(seeds.sizes),
            }
            yield pa.record_batch(
                {"pattern": batch["pattern"].take(seeds.rows)} | seed_columns
            )

    return (
        patterns.select("pattern", "tokens")
        .mapInArrow(generate_seeds, "pattern string, seed bigint, start bigint")
        .withColumn(
            "places", F.sequence("start", F.col("start") + params.min_match - 1)
        )
        .groupBy("pattern", "seed")
        .agg(covered_positions().alias("places"))
    )


def _with_templates(items: DataFrame, frequent_seeds: DataFrame) -> DataFrame:
    """Add the boilerplate token count (``n_granted``) and the template columns.

    ``template``, ``template_tokens`` and ``layout`` (-1 at a gap) are null unless ``n_granted`` reaches ``n_needed``.
    """
    boilerplate = frequent_seeds.groupBy(F.col("pattern").alias("item")).agg(
        F.sort_array(covered_positions()).alias("stock")
    )
    with_gap_sql = "if(get(stock, i - 1) < place - 1, array(-1, place), array(place))"
    layout_sql = f"flatten(transform(stock, (place, i) -> {with_gap_sql}))"
    return (
        items.join(boilerplate, "item", "left")
        .withColumn("n_granted", F.coalesce(F.array_size("stock"), F.lit(0)))
        .withColumn("layout", F.expr(f"if(n_granted >= n_needed, {layout_sql}, NULL)"))
        .withColumn(
            "template_tokens",
            F.expr(
                f"transform(layout, place -> coalesce(get(tokens, int(place)), {_GAP}))"
            ),
        )
        .withColumn(
            "template",
            F.concat(
                F.lit("template "), F.md5(F.col("template_tokens").cast("string"))
            ),
        )
        .drop("stock")
    )
