"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rackledger.session import create_small_dataframe

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = """
    address counts document fingerprint findings gaps kept n_tokens n_words part path place rank row row_id score
    shingles size spans taken values words
""".split()

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def generate_text(n_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉTÉ two"),
    (6, "no break or\x1cnext\x85line 🙂\0 12"),
    (7, generate_text(60, 7)),
    (7, generate_text(60, 7)),
    (7, generate_text(70, 8)),
    (None, generate_text(80, 9)),
    (None, None),
    (-8, generate_text(70_000, 10)),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding a dummy column for each of :data:`CLASHING_NAMES` not in the schema."""
    df = create_small_dataframe(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_NAMES if name not in df.columns}
    )
