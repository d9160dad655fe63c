"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "key",
    "count",
    "hash",
    "lines",
    "kept",
    "shard",
    "run",
    "quality",
    "file",
    "odd.name",
)


def words(n_words: int, seed: int, vocab_size: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(n_words)]


def generate_text(
    n_words: int, seed: int, stop_words: str = "the of and to a in is that"
) -> str:
    """Generate random sentences in which about a third of the words are stop words."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(rng.randint(4, 16), n_words)
        rare_words = (
            "".join(rng.choices("etaoinshrdlu", k=rng.randint(4, 9)))
            for _ in range(length)
        )
        sentence = [
            rng.choice(stop_words.split()) if rng.random() < 0.35 else word
            for word in rare_words
        ]
        sentences.append(" ".join(sentence).capitalize() + ".")
        n_words -= length
    return " ".join(sentences)


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create documents from ``(doc_id, text, ...)`` tuples, adding columns that collide with internal column names."""
    schema = f"doc_id bigint, text string{extra_ddl and ', '}{extra_ddl}"
    column_names = [field.split()[0] for field in schema.split(", ")]
    docs = create_df(spark, (dict(zip(column_names, row)) for row in rows), schema)
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )
