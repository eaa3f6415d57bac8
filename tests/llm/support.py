"""Synthetic text and the edge-case rows that every text operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import create_local_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "we",
    "zu",
    "ö",
    "qua",
    "ben",
    "dor",
)
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "doc",
    "salt",
    "side",
    "range",
    "id",
    "n",
    "label",
    "place",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, non-BMP and control characters, long texts, and duplicate ids and rows."""
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "😀 İß\x00 漢字 \x1c x\r\n",
        "z" * 20_000,
        generate_text(1, 30_000),
    ]
    duplicate_row = (900, generate_text(2, 40))
    return [
        *enumerate(texts, 800),
        duplicate_row,
        duplicate_row,
        (900, generate_text(3, 40)),
        (None, generate_text(4, 40)),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in (*INTERNAL_COLUMN_NAMES, *names)}
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
