"""Column expressions for binary price direction labels and predicted probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_increase_label(price: Column, future_price: Column) -> Column:
    """Return 1 if the future price is strictly higher, 0 if not, and null if either price is null."""
    return (future_price > price).cast("int")


def threshold_label(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability of a price increase is at least ``threshold``, otherwise 0."""
    return (probability >= threshold).cast("int")


def sigmoid(margin: Column) -> Column:
    """Convert the log-odds ``margin`` to a probability."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the label without overflowing on extreme margins."""
    wrong_class_margin = margin * (1 - 2 * label)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(wrong_class_margin))
    )
