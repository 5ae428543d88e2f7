"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.sources.literals import create_literal_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "ba", "dor", "wi", "ñe", "po", "gha")
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "n_removed",
    "finding",
    "text_tag",
    "prefix",
    "row",
    "label",
    "ids",
    "count",
    "odd.name",
)


def generate_text(
    seed: int, n_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank and very long texts, null ids, a duplicate row, and two texts sharing an id."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, generate_text(903, 120_000)),
        (None, generate_text(904, 70)),
        (None, None),
        (905, generate_text(905, 70)),
        (905, generate_text(905, 70)),
        (906, generate_text(906, 70)),
        (906, generate_text(904, 70)),
        (-7, "\U0001f9d9 漢字 \x00"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to test for name collisions."""
    docs = create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
