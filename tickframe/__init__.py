"""Market time series on Spark: feature engineering from quotes, price direction models and model evaluation."""

__version__ = "0.1.0"
