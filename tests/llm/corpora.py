"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitlake.sources.literal import literal_table

SYLLABLES = {
    "en": ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "wh", "ly"],
    "de": ["sch", "ein", "ung", "ü", "keit", "ge", "ver", "ß", "pf", "au", "en", "tz"],
    "ru": ["ст", "но", "то", "на", "ен", "ов", "ни", "ра", "во", "ко", "жи", "щу"],
}
# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id score row bits first block part lot leaks secrets toxic host vector".split()
)


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random text in which a few short words are common and most long words are rare."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_texts(rng: random.Random) -> list[str | None]:
    """Return null, empty, whitespace-only, very short, special-character and very long texts."""
    short_texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "a",
        "A b",
        "\x00 \x00\x00",
        "İẞ É\u00a0é 😀\u2003中文 ▁x",
        "12 34 !?",
    ]
    return [*short_texts, generate_text(rng, 120_000), "x" * 600_000, "ha " * 5000]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    return (
        literal_table(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def with_edge_case_rows(rng: random.Random, docs: list[tuple]) -> list[tuple]:
    """Return the (ID, text) rows followed by edge-case texts, a duplicate row, a duplicate ID and null-ID rows."""
    edge_case_rows = [
        (1_000_000 + i, text) for i, text in enumerate(make_edge_case_texts(rng))
    ]
    null_id_rows = [(None, docs[2][1]), (None, generate_text(rng, 30)), (None, None)]
    return [
        *docs,
        *edge_case_rows,
        docs[0],
        (docs[1][0], generate_text(rng, 30)),
        *null_id_rows,
    ]
