"""Fuzzy matching of strings within an edit distance of 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein


def join_within_one_edit(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return all ``(asked, known, edits)`` matches within edit distance 1 between two single-column DataFrames.

    Two strings match if and only if both split into the same prefix and suffix with at most one character in between.
    Joining on these signatures finds every match without comparing unrelated strings.
    """
    candidates_df = (
        _generate_edit_signatures(query_df, "asked")
        .join(_generate_edit_signatures(reference_df, "known"), "cut")
        .select("asked", "known")
        .distinct()
    )
    # levenshtein returns -1 above the threshold, which can only happen on a hash collision.
    return candidates_df.withColumn("edits", levenshtein("asked", "known", 1)).filter(
        "edits >= 0"
    )


def _generate_edit_signatures(df: DataFrame, text_col: str) -> DataFrame:
    prefix_lengths_df = (
        df.toDF(text_col)
        .dropna()
        .distinct()
        .selectExpr(text_col, f"explode(sequence(0, length({text_col}))) AS head")
    )
    return prefix_lengths_df.selectExpr(
        "*", "explode(array(0, 1)) AS skipped"
    ).selectExpr(
        text_col,
        f"xxhash64(head, left({text_col}, head), substr({text_col}, head + skipped + 1)) AS cut",
    )
