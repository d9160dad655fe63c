"""Score document quality from text features and site-level priors, using hierarchical empirical Bayes.

A classifier predicts the probability that each text is high quality. The mean for each (host, path) is shrunk toward
the host mean, and the host mean toward the corpus mean, with more shrinkage for smaller groups (Jewell's hierarchical
credibility model). The shrinkage strength is estimated from the corpus by nested ANOVA. The path's leave-one-out
estimate is then the prior to which the text's likelihood ratio is applied.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import documents
from tickframe.llm.arrays import rebatch_by_size
from tickframe.llm.quality_model import FEATURES, fit_quality_model, text_features
from tickframe.llm.scratch import Scratch, stored
from tickframe.runtime import repartition_small_scan

# Prior strength ranges from one document to this cap, which is used when a level has no between-group variance.
_MAX_STRENGTH = 1e9
# Clip priors away from 0 and 1 so that the text always affects the posterior.
_MIN_PRIOR = 1e-3


@dataclass(frozen=True)
class QualityParams:
    """The minimum posterior for keeping a document, and the maximum number of labelled training examples."""

    threshold: float = 0.5
    max_examples: int = 200_000


@dataclass(frozen=True)
class Shrinkage:
    """The corpus mean quality, and the host and path prior strengths as pseudo-counts of documents."""

    mean: float
    host_strength: float
    path_strength: float


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    params: QualityParams = QualityParams(),
) -> DataFrame:
    """Return each row's ``document`` key, site, ``text_quality``, both priors, posterior ``quality`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad) for a subset of documents. Other values are
    ignored, and multiple labels for a document are averaged. Labels are only used to train the classifier; unless both
    classes are present, every posterior is 0.5. ``host`` and ``path`` are expressions on ``docs``, such as
    ``url_host`` and ``url_section`` of a URL; nulls are treated as empty strings.

    Null or blank texts get null scores, are not kept and are excluded from site statistics. Long texts are not
    truncated. Rows with a null id are scored normally, duplicate rows each count, the threshold is inclusive, and
    empty input gives an empty result.
    """
    site = (
        F.coalesce(expr.cast("string"), F.lit("")).alias(name)
        for name, expr in (("host", host), ("path", path))
    )
    targets = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(documents.doc_id())
        .agg(F.avg("quality").alias("quality"))
    )
    has_words = F.col("log_words") > 0
    with Scratch(docs.sparkSession, "quality") as scratch:
        features = scratch.keep(
            _extract_features(
                repartition_small_scan(
                    docs.select(documents.document_key(), *site, documents.text())
                )
            )
        )
        examples = features.where(has_words).join(
            targets, F.col("document.doc_id") == F.col("doc_id")
        )
        model = fit_quality_model(examples, params.max_examples)

        scored = features.select(
            "document",
            "host",
            "path",
            F.when(has_words, model.log_odds()).alias("log_odds"),
        )
        scored = with_site_priors(
            scored.withColumn("text_quality", _sigmoid(F.col("log_odds"))), scratch
        )
        prior = F.least(
            F.greatest("path_prior", F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR)
        )
        quality = _sigmoid(
            F.col("log_odds") - model.prior_log_odds + F.log(prior / (1 - prior))
        )
        # Round so that floating-point summation order cannot change the outcome at the threshold.
        results = scored.withColumn("quality", F.round(quality, 9)).withColumn(
            "kept", F.coalesce(F.col("quality") >= params.threshold, F.lit(False))
        )
        columns = (
            "document",
            "host",
            "path",
            "text_quality",
            "host_prior",
            "path_prior",
            "quality",
            "kept",
        )
        return stored(results.select(*columns), "quality-scores")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    params: QualityParams = QualityParams(),
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks as ``kept``."""
    return documents.without(
        docs, score_quality(docs, labels, host, path, params).where("NOT kept")
    )


def with_site_priors(scored: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``: leave-one-out shrinkage estimates of the site's mean ``text_quality``."""
    score = F.col("text_quality")
    path_stats = scratch.keep(
        scored.where(score.isNotNull())
        .groupBy("host", "path")
        .agg(
            F.count("*").cast("double").alias("n"),
            F.sum(score).alias("total"),
            F.sum(score**2).alias("squares"),
        )
    )
    shrinkage = estimate_shrinkage(path_stats)

    def downweight(amount: Column, n: Column) -> Column:
        """Scale a path's contribution to its host so that it counts as at most ``path_strength`` documents."""
        return amount * shrinkage.path_strength / (n + shrinkage.path_strength)

    n, total = F.col("n"), F.col("total")
    host_stats = scratch.keep(
        path_stats.groupBy("host").agg(
            F.sum(downweight(n, n)).alias("host_n"),
            F.sum(downweight(total, n)).alias("host_total"),
        )
    )
    host_n = F.col("host_n") - downweight(n, n) + downweight(n - 1, n - 1)
    host_total = (
        F.col("host_total") - downweight(total, n) + downweight(total - score, n - 1)
    )
    return (
        scored.join(path_stats.join(host_stats, "host"), ["host", "path"], "left")
        .withColumn(
            "host_prior",
            _shrink_to_prior(
                host_total, host_n, F.lit(shrinkage.mean), shrinkage.host_strength
            ),
        )
        .withColumn(
            "path_prior",
            _shrink_to_prior(
                total - score, n - 1, F.col("host_prior"), shrinkage.path_strength
            ),
        )
        .select(*scored.columns, "host_prior", "path_prior")
    )


def estimate_shrinkage(path_stats: DataFrame) -> Shrinkage:
    """Estimate prior strengths from the within-path, between-path and between-host variances (method of moments).

    ``path_stats`` has the ``n``, ``total`` and sum of ``squares`` for each ``host`` and path.
    """
    sums = (
        path_stats.groupBy("host")
        .agg(
            F.count("*").alias("n_paths"),
            *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
            F.sum(F.col("total") ** 2 / F.col("n")).alias("by_path"),
            F.sum(F.col("n") ** 2).alias("path_sizes"),
        )
        .agg(
            F.count("*").alias("n_hosts"),
            *(
                F.sum(name).alias(name)
                for name in (
                    "n_paths",
                    "n",
                    "total",
                    "squares",
                    "by_path",
                    "path_sizes",
                )
            ),
            F.sum(F.col("total") ** 2 / F.col("n")).alias("by_host"),
            F.sum(F.col("n") ** 2).alias("host_sizes"),
            F.sum(F.col("path_sizes") / F.col("n")).alias("nested_sizes"),
        )
        .first()
    )
    if sums.n_hosts == 0:
        return Shrinkage(0.5, _MAX_STRENGTH, _MAX_STRENGTH)

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares, 0.0) / dof if dof > 0.5 else 0.0

    def estimate_strength(between_var: float) -> float:
        return (
            min(max(within_var / between_var, 1.0), _MAX_STRENGTH)
            if between_var > 0
            else _MAX_STRENGTH
        )

    within_var = estimate_variance(sums.squares - sums.by_path, sums.n - sums.n_paths)
    explained = (sums.n_paths - sums.n_hosts) * within_var
    path_var = estimate_variance(
        sums.by_path - sums.by_host - explained, sums.n - sums.nested_sizes
    )
    explained = (sums.n_hosts - 1) * within_var + (
        sums.nested_sizes - sums.path_sizes / sums.n
    ) * path_var
    host_var = estimate_variance(
        sums.by_host - sums.total**2 / sums.n - explained,
        sums.n - sums.host_sizes / sums.n,
    )
    return Shrinkage(
        sums.total / sums.n, estimate_strength(host_var), estimate_strength(path_var)
    )


def _extract_features(texts: DataFrame) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text"):
            key_columns = {name: chunk[name] for name in ("document", "host", "path")}
            yield pa.record_batch(key_columns | text_features(chunk["text"]))

    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return texts.mapInArrow(
        featurize,
        f"document {documents.KEY_TYPE}, host string, path string, {feature_schema}",
    )


def _shrink_to_prior(
    total: Column, n: Column, prior: Column, strength: float
) -> Column:
    return (total + strength * prior) / (n + strength)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
