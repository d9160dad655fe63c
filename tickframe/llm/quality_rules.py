"""Filter out texts whose character or common-word distribution diverges from that of their language.

A reference distribution is fitted per language over a corpus, and each text's two histograms are compared with it
using the Jensen-Shannon distance. Short texts diverge from any reference by chance, so each test has a minimum length,
and above that length allows for the divergence expected from sampling noise.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import arrays, documents
from tickframe.llm.arrays import CHARACTER_CLASSES, Lists, rebatch_by_size, raw_values
from tickframe.llm.scratch import Scratch
from tickframe.runtime import share, repartition_small_scan

# All references are sent to every task. Exceeding this limit indicates that ``lang`` is not a language column.
MAX_LANGUAGES = 2_000
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_COUNTING_BYTES = 4 << 20
# Number of 64-bit words in the duplicate-text bitmap, which also bounds the number of broadcast rows.
_BITMAP_WORDS = 1 << 19
_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reference_lang string, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class RuleParams:
    """Base rule thresholds, reference size, and the minimum length and maximum distance of each test.

    A text's divergence may exceed the squared maximum distance by ``noise_allowance`` times the expected sampling noise.
    The corpus-wide prior has the weight of ``prior_texts`` texts in each language's character distribution.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    n_common_words: int = 16
    prior_texts: int = 10
    min_characters_tested: int = 100
    max_character_distance: float = 0.2
    min_words_tested: int = 50
    max_word_distance: float = 0.25
    noise_allowance: float = 3.0


class Reference(NamedTuple):
    """A language's distributions over ``CHARACTER_CLASSES`` and its common ``words``, with a last bin for other words."""

    character_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def fit_references(
    docs: DataFrame, params: RuleParams = RuleParams()
) -> dict[str, Reference]:
    """Fit a reference for every ``lang``, however rare, from the texts that pass the base rules.

    Words are ASCII-lowercased, and frequency ties are broken by ascending byte order.
    Texts are deduplicated so that a heavily copied one cannot dominate the reference. For the same reason, the
    character distribution of a language with few texts is shrunk toward that of the corpus.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        valid_batches = (
            batch.filter(~base_measures(batch["text"], params)["base_failed"])
            for batch in rebatch_by_size(batches, "text")
        )
        for batch in rebatch_by_size(valid_batches, "text", _COUNTING_BYTES):
            for lang in batch["lang"].unique():
                for kind, names, counts in _count_classes_and_words(
                    batch.filter(pc.equal(batch["lang"], lang))
                ):
                    labels = {
                        "lang": pa.repeat(lang, len(names)),
                        "kind": pa.repeat(kind, len(names)),
                    }
                    yield pa.record_batch(labels | {"name": names, "n": counts})
        # The worker is reused after this task and would otherwise retain the memory of its word tables.
        pa.default_memory_pool().release_unused()

    # Spark applies the rank limit within each task first, so no single task receives a language's full vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "name")
    )
    with Scratch(docs.sparkSession, "references") as scratch:
        languages = (
            _distinct_texts(_texts(docs).where("lang IS NOT NULL"), scratch)
            .mapInArrow(
                count_batches, "lang string, kind string, name string, n bigint"
            )
            .groupBy("lang", "kind", "name")
            .agg(F.sum("n").alias("n"))
            .withColumn("rank", rank)
            .where(F.col("rank") <= max(params.n_common_words, len(CHARACTER_CLASSES)))
            .groupBy("lang")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("rank", "kind", "name", "n"))
                ).alias("counts")
            )
            .take(MAX_LANGUAGES + 1)
        )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    corpus_class_counts = sum(_class_counts(language.counts) for language in languages)
    return {
        language.lang: _build_reference(language.counts, corpus_class_counts, params)
        for language in languages
    }


def apply_rules(
    docs: DataFrame,
    references: Mapping[str, Reference],
    params: RuleParams = RuleParams(),
) -> DataFrame:
    """Return each input row's ``base_measures``, ``kept`` flag and distances from ``reference_lang``.

    A text is kept unless it fails the base rules or a test whose minimum length it meets; skipped tests have a null
    distance. If its ``lang`` is null or has no reference, it is compared with the nearest reference, with ties broken
    by name. A null text is treated as empty and fails the base rules, and long texts are not truncated.
    Rows are evaluated independently, so null ids and duplicate rows pass through, and empty input gives empty output.
    """
    shared_references = share(docs.sparkSession, dict(sorted(references.items())))

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            measures = base_measures(batch["text"], params)
            is_outlier, distances = _compare_to_references(
                batch, shared_references.value, params
            )
            is_kept = ~measures["base_failed"] & ~is_outlier
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **measures, "kept": is_kept, **distances}
            )

    return _texts(docs).mapInArrow(evaluate_batches, _SCHEMA)


def base_measures(texts: pa.Array, params: RuleParams) -> dict[str, np.ndarray]:
    """Compute per-text counts and flag texts that are too short or repetitive. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, and ``n_symbols`` those in ``#*$%&|<>``. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words in a window that occurs more than once.
    """
    text_bytes = raw_values(texts)
    in_word = ~arrays.is_whitespace(text_bytes.values)
    words = arrays.word_hashes(text_bytes, in_word)
    n_repeated = arrays.repeated_word_counts(words, params.repeat_window)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return {
        "n_words": words.sizes,
        "word_chars": text_bytes.sums(in_word & (text_bytes.values & 0xC0 != 0x80)),
        "n_symbols": text_bytes.sums(
            np.frombuffer(text_bytes.values.tobytes().translate(_IS_SYMBOL), bool)
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": n_repeated,
        "base_failed": (words.sizes < params.min_words)
        | (100 * n_repeated > params.max_repeat_percent * words.sizes),
    }


def jensen_shannon(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the divergence, in bits, of each row of ``counts`` from ``shares``. Its square root is the distance."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mixture = (observed + shares) / 2

    def kl_divergence(probs: np.ndarray) -> np.ndarray:
        return (
            probs
            * np.log2(
                np.divide(probs, mixture, out=np.ones_like(mixture), where=probs > 0)
            )
        ).sum(axis=1)

    return np.maximum(kl_divergence(observed) + kl_divergence(shares), 0) / 2


def _texts(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(
        docs.select(documents.doc_id(), F.col("lang").cast("string"), documents.text())
    )


def _distinct_texts(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate on ``lang`` and ``text``. Rows that a bitmap of duplicate hashes proves unique skip the shuffle."""
    hashed = texts.select("lang", "text", F.xxhash64("lang", "text").alias("hash"))
    word_index = F.shiftright("hash", 6).bitwiseAND(_BITMAP_WORDS - 1).alias("word")
    bit_mask = F.expr("shiftleft(1L, CAST(hash & 63 AS int))")
    duplicate_hashes = hashed.groupBy("hash").count().where("count > 1")
    bitmap = scratch.keep(
        duplicate_hashes.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    joined = hashed.select("*", word_index).join(F.broadcast(bitmap), "word", "left")
    is_unique = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) == 0
    unique, possible_duplicates = (
        joined.where(condition).select("lang", "text")
        for condition in (is_unique, ~is_unique)
    )
    return unique.union(possible_duplicates.distinct())


def _count_classes_and_words(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, pa.Array, pa.Array]]:
    """Yield counts per character class, counts per word, and the total numbers of words and texts."""
    chunks = (raw_values(chunk["text"]) for chunk in rebatch_by_size([batch], "text"))
    class_counts = sum(
        arrays.character_histograms(chunk).sum(axis=0) for chunk in chunks
    )
    yield "class", pa.array(CHARACTER_CLASSES), pa.array(class_counts)
    word_counts = (
        pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        .flatten()
        .value_counts()
    )
    names, counts = word_counts.filter(
        pc.not_equal(word_counts.field("values"), "")
    ).flatten()
    yield "word", names.cast(pa.string()), counts
    yield "total", pa.array(["words", "texts"]), pa.array(
        [counts.sum().as_py() or 0, len(batch)]
    )


def _class_counts(counts: list) -> np.ndarray:
    by_class = {entry.name: entry.n for entry in counts if entry.kind == "class"}
    return np.array([by_class[name] for name in CHARACTER_CLASSES])


def _build_reference(
    counts: list, corpus_class_counts: np.ndarray, params: RuleParams
) -> Reference:
    totals = {entry.name: entry.n for entry in counts if entry.kind == "total"}
    class_counts = _class_counts(counts)
    prior = _adjust_counts_to_script(corpus_class_counts, class_counts)
    weight = totals["texts"] / (totals["texts"] + params.prior_texts)
    character_shares = (
        weight * class_counts / class_counts.sum() + (1 - weight) * prior / prior.sum()
    )
    top_words = [entry for entry in counts if entry.kind == "word"][
        : params.n_common_words
    ]
    word_counts = np.array(
        [entry.n for entry in top_words]
        + [totals["words"] - sum(entry.n for entry in top_words)]
    )
    return Reference(
        character_shares,
        [entry.name for entry in top_words],
        word_counts / totals["words"],
    )


def _adjust_counts_to_script(
    class_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Redistribute letter counts to match the ratio of cased to caseless letters in ``target_counts``."""
    lower, upper, caseless, *others = class_counts
    upper_share = upper / max(lower + upper, 1)
    caseless_share = target_counts[2] / max(target_counts[:3].sum(), 1)
    shares = (
        (1 - caseless_share) * (1 - upper_share),
        (1 - caseless_share) * upper_share,
        caseless_share,
    )
    return np.array(
        [*((lower + upper + caseless) * share for share in shares), *others]
    )


def _word_histograms(texts: pa.Array, common_words: list[str]) -> np.ndarray:
    words = arrays.word_hashes(raw_values(pc.ascii_lower(texts)))
    common_hashes = arrays.word_hashes(
        raw_values(pa.array(common_words, pa.string()))
    ).values
    bins = (
        pc.index_in(words.values, pa.array(common_hashes))
        .fill_null(len(common_hashes))
        .to_numpy()
    )
    return arrays.histograms(Lists(bins, words.offsets), len(common_hashes) + 1)


def _compare_to_references(
    batch: pa.RecordBatch, references: Mapping[str, Reference], params: RuleParams
) -> tuple[np.ndarray, dict]:
    """Return an outlier mask and the reference and distance columns. Two-row arrays hold the character and word tests."""
    character_counts = arrays.character_histograms(raw_values(batch["text"]))
    divergences = np.full((2, len(batch)), np.inf)
    lengths = np.zeros((2, len(batch)))
    nearest_lang = np.full(len(batch), None)
    reference_indices = pc.index_in(
        batch["lang"], pa.array(list(references), pa.string())
    )
    for index, (lang, reference) in enumerate(references.items()):
        rows = np.flatnonzero(pc.equal(reference_indices, index).fill_null(True))
        if len(rows) == 0:
            continue
        counts = character_counts[rows], _word_histograms(
            batch["text"].take(rows), reference.words
        )
        lang_divergences = np.array(
            list(
                map(
                    jensen_shannon,
                    counts,
                    (reference.character_shares, reference.word_shares),
                )
            )
        )
        is_nearer = lang_divergences.sum(axis=0) < divergences[:, rows].sum(axis=0)
        divergences[:, rows[is_nearer]], nearest_lang[rows[is_nearer]] = (
            lang_divergences[:, is_nearer],
            lang,
        )
        lengths[:, rows] = [histograms.sum(axis=1) for histograms in counts]

    is_tested = (lengths > 0) & (
        lengths >= [[params.min_characters_tested], [params.min_words_tested]]
    )
    # A sample of size n from a distribution over k bins has an expected divergence of (k - 1) / (8 n ln 2) bits.
    sampling_noise = [[len(CHARACTER_CLASSES) - 1], [params.n_common_words]] / (
        8 * np.log(2) * np.maximum(lengths, 1)
    )
    thresholds = np.square(
        [[params.max_character_distance], [params.max_word_distance]]
    )
    is_outlier = is_tested & (
        divergences > thresholds + params.noise_allowance * sampling_noise
    )
    return is_outlier.any(axis=0), {
        "reference_lang": pa.array(nearest_lang, pa.string()),
        "character_distance": pa.array(np.sqrt(divergences[0]), mask=~is_tested[0]),
        "word_distance": pa.array(np.sqrt(divergences[1]), mask=~is_tested[1]),
    }
