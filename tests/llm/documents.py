"""Small document tables for the corpus tests. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

LONG_TEXT = " ".join(f"word{i % 997} and more" for i in range(40_000))

# Null and duplicate IDs, a duplicate row, and null, empty, blank, non-alphabetic, multi-byte and very long texts.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (None, None),
    (-5, None),
    (1, ""),
    (2, " \t\n"),
    (3, "12 34 !?"),
    *[(4, "the same row twice over")] * 2,
    (4, "another text under that id"),
    (5, "Ünï \x00 cödé 🏡 日本語 e\u0301\u00a0İstanbul"),
    (2**62, LONG_TEXT),
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "Score results row key label weight block slot rank range content spans fingerprint n_tokens tags".split()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL string."""
    return create_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    ).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' columns or contain a dot."""
    return docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def generate_text(rng: Random, vocabulary: list[str], n_words: int) -> str:
    """Generate a text of ``n_words`` words sampled from the vocabulary."""
    return " ".join(rng.choices(vocabulary, k=n_words))
