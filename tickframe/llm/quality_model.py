"""Logistic regression model of text quality, based on language-independent surface features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import arrays

FEATURES = (
    "upper_share",
    "digit_share",
    "stop_share",
    "punctuation_share",
    "symbol_share",
    "other_share",
    "stutter_share",
    "repeat_share",
    "odd_start_share",
    "odd_end_share",
    "short_word_share",
    "log_words",
)
# Smoothing terms added to the ratio denominators, so one unusual word doesn't dominate a short text.
_EXTRA_CHARACTERS, _EXTRA_WORDS = 20, 4
_IS_SPECIAL_CHAR = np.array(
    [
        byte < 0x80 and not chr(byte).isalnum() and chr(byte) not in ".,"
        for byte in range(256)
    ]
)
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights for ``FEATURES``, and the prior log-odds of high-quality text in the training sample."""

    weights: tuple[float, ...]
    intercept: float
    prior_log_odds: float

    def log_odds(self) -> Column:
        """Compute the log-odds that a text is high quality from its feature columns."""
        return sum(
            (weight * F.col(name) for name, weight in zip(FEATURES, self.weights)),
            F.lit(self.intercept),
        )


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``FEATURES`` over each full text: character class ratios, repetition and word shape."""
    text_bytes = arrays.raw_values(texts)
    char_counts = arrays.character_histograms(text_bytes)
    shares = char_counts / (char_counts.sum(axis=1, keepdims=True) + _EXTRA_CHARACTERS)
    features = {
        f"{name}_share": share
        for name, share in zip(arrays.CHARACTER_CLASSES, shares.T)
    }

    starts, ends = arrays.spans(text_bytes, ~arrays.is_whitespace(text_bytes.values))
    words = arrays.Lists(
        arrays.span_hashes(text_bytes.values, starts.values, ends), starts.offsets
    )
    word_counts = {
        "stutter_share": words.sums(~words.run_starts()),
        "repeat_share": arrays.repeated_word_counts(words, 5),
        "odd_start_share": words.sums(
            _IS_SPECIAL_CHAR[text_bytes.values[starts.values]]
        ),
        "odd_end_share": words.sums(_IS_SPECIAL_CHAR[text_bytes.values[ends - 1]]),
        "short_word_share": words.sums(ends - starts.values <= 3),
    }
    features |= {
        name: counts / (words.sizes + _EXTRA_WORDS)
        for name, counts in word_counts.items()
    }
    features["log_words"] = np.log1p(words.sizes)
    return {name: features[name] for name in FEATURES}


def fit_quality_model(
    examples: DataFrame, max_examples: int, l2: float = 1.0
) -> QualityModel:
    """Fit on a hash-based sample of at most ``max_examples`` rows with ``document``, ``FEATURES`` and ``quality``.

    If the sample doesn't contain both classes, return a model that predicts even odds for every text.
    """
    sample_hash = F.pmod(F.xxhash64("document"), F.lit(2**40))
    # This prefilter is only an optimization: it avoids each task sending ``max_examples`` rows to the global limit.
    candidates = examples.where(
        sample_hash < 2**41 * max_examples / max(examples.count(), 1)
    )
    sample = (
        candidates.orderBy(sample_hash, "document")
        .limit(max_examples)
        .select("quality", *FEATURES)
        .toArrow()
    )
    labels = sample["quality"].to_numpy()
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    if not 0 < labels.sum() < len(labels):
        return QualityModel((0.0,) * len(FEATURES), 0.0, 0.0)

    # Floor the standard deviation so a feature that is nearly constant in training can't dominate an outlier's score.
    means = features.mean(axis=0)
    scales = np.maximum(features.std(axis=0), 0.05)
    coefficients = _logistic_regression(
        np.column_stack([np.ones(len(labels)), (features - means) / scales]), labels, l2
    )
    weights = coefficients[1:] / scales
    prior_log_odds = np.log(labels.mean() / (1 - labels.mean()))
    return QualityModel(
        tuple(weights.tolist()),
        float(coefficients[0] - weights @ means),
        float(prior_log_odds),
    )


def _logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, l2: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + l2 * weights @ weights / 2

    weights = np.zeros(inputs.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + l2 * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - labels) + l2 * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            return weights
    raise ArithmeticError(
        f"The quality model did not converge in {_MAX_NEWTON_STEPS} steps"
    )
