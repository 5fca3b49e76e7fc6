"""Detect and redact credentials. High-recall regexes extract candidates, and a random forest drops false positives.

The features are a candidate's length, its character class transitions, its dictionary word coverage, the document's
path and the surrounding words. Everything runs as array expressions within the document's row, so a scan needs no
shuffle and is not affected by key skew.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from rackledger.functions.arrays import let
from rackledger.llm.corpus import bounded_sample
from rackledger.llm.expressions import (
    count_matched_chars,
    null_to_empty,
    safe_ratio,
    running_totals,
)
from rackledger.llm.forest import Forest, fit_forest
from rackledger.operators.rows import with_expensive_column

REDACTION = "[REDACTED]"

# Words that are common in identifiers and placeholders, and rare in random strings.
DICTIONARY = """
    abstract access account admin android api application array auth base bean buffer build cache change check class
    client code config connection context controller create data database default demo dummy element enter error event
    example factory fake field file format function get handler here http image impl index info input insert item java
    key lib list local manager message method model module name new none null number object output package parser
    password path placeholder project provider public reader redacted replace request required response result sample
    secret server service session set source spring stream string system table test the token type update user util
    value version view window with your
""".split()

# Context keywords that indicate a credential, and those that indicate a false positive.
SECRET_WORDS = "api auth bearer credential key login pass passwd password private pwd secret signing token".split()
HARMLESS_WORDS = """
    checksum commit digest dummy etag example fake hash integrity md5 public revision sha trace uuid
""".split()

# Substrings of paths that typically hold credentials, and of paths that mostly hold hashes and examples.
SECRET_PATHS = "config credential deploy env properties secret settings".split()
HARMLESS_PATHS = "changelog doc example fixture lock readme sample test vendor".split()

# Documented prefixes of private keys, JWTs and well-known providers' keys.
ISSUER_PREFIXES = """
    -----BEGIN AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-
""".split()

_KEY_CHAR = "[A-Za-z0-9+/_-]"
_PRIVATE_KEY_PATTERN = r"-----BEGIN[A-Z ]{1,20}PRIVATE KEY[A-Z ]{0,8}-----(?:[\w\s+/=:,\\]|-(?!-))*+-----END[A-Z ]{1,40}-----"
_JWT_PATTERN = r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
# At least 20 key characters, excluding a single long word.
_LONG_TOKEN_PATTERN = (
    rf"(?={_KEY_CHAR}{{20}})(?![A-Z]?[a-z]++(?!{_KEY_CHAR})){_KEY_CHAR}++={{0,2}}"
)
_SECRET_NAME_PATTERN = "(?i:password|passwd|pwd|secret|token|key)"
_ASSIGNMENT_OPERATOR_PATTERN = r"[ \t]{0,16}(?:=>|:=|[:=])[ \t]{0,8}"
_ASSIGNED_VALUE_PATTERN = rf"""(?=[^\s"',;=>][^\s"',;]{{7}})(?<={_SECRET_NAME_PATTERN}["']?{_ASSIGNMENT_OPERATOR_PATTERN}["']?)[^\s"',;]++"""
_XML_VALUE_PATTERN = rf"(?<={_SECRET_NAME_PATTERN}>)[^\s<]{{8,}}+(?=</)"
_URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{4,}+(?=@)"
# The first lookbehind of each alternative is cheap and rejects nearly every position in the text.
CANDIDATE_PATTERN = (
    rf"(?<!{_KEY_CHAR})(?:{_PRIVATE_KEY_PATTERN}|{_JWT_PATTERN}"
    rf"""|(?<=[:=>"'\t]|[:=> ] )(?:{_URL_PASSWORD_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_XML_VALUE_PATTERN})|{_LONG_TOKEN_PATTERN})"""
)

_CHAR_CLASS_RUN_PATTERN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
_CONTEXT_CHARS = 32


def train_secret_filter(
    findings: DataFrame, sample_rows: int = 5000, seed: int = 0
) -> Forest:
    """Train the random forest on at most ``sample_rows`` labelled findings.

    A finding has the candidate's ``value``, the text ``before`` and ``after`` it, a ``path`` and the label
    ``is_secret``. Null strings are treated as empty and unlabelled findings are ignored. Both classes must be present.
    """
    text_cols = [
        null_to_empty(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    sample = bounded_sample(
        findings.filter("is_secret IS NOT NULL").select(*text_cols, "is_secret"),
        sample_rows,
        seed,
    )
    rows = sorted(
        sample.select(
            _build_features(*map(col, sample.columns[:-1])), "is_secret"
        ).collect()
    )
    if len({row.is_secret for row in rows}) < 2:
        raise ValueError("the findings must hold both secrets and false alarms")
    features, labels = zip(*rows)
    return fit_forest(
        list(features[0].asDict()),
        np.array(features),
        np.array(labels, bool),
        seed=seed,
    )


def scan_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Scan each document's full ``text`` for secrets. ``path_col`` names the column holding its source path.

    Returns ``doc_id``, ``n_candidates``, ``n_secrets``, the ``findings`` and the ``redacted`` text. A finding has a
    zero-based ``start`` offset in code points, a ``length``, the forest's ``score`` and ``is_secret``, which is true
    when the score is at least ``min_score``. It never includes the candidate value.

    Null and empty texts have no findings and are returned unchanged, and a null path is treated as empty. There is one
    output row per input row, including long, duplicate and null-id rows, so empty input gives empty output. Other
    columns are ignored regardless of name.
    """
    return _with_secret_findings(
        docs.select("doc_id", "text", null_to_empty(path_col).alias("path")),
        forest,
        min_score,
    ).select(
        "doc_id",
        size("findings").cast("bigint").alias("n_candidates"),
        size(array_remove("findings.is_secret", False))
        .cast("bigint")
        .alias("n_secrets"),
        "findings",
        "redacted",
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Replace each secret found by :func:`scan_secrets` with :data:`REDACTION`, keeping all rows and columns.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changes. Other columns pass through
    unchanged, regardless of name.
    """
    df = docs.select(
        "text", null_to_empty(path_col).alias("path"), struct("*").alias("row")
    )
    redacted_row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(
        array_contains("findings.is_secret", True), redacted_row
    ).otherwise(col("row"))
    return _with_secret_findings(df, forest, min_score).select(
        inline(array(output_row))
    )


def _with_secret_findings(df: DataFrame, forest: Forest, min_score: float) -> DataFrame:
    """Add ``findings`` and ``redacted`` by splitting the text into candidate ``values`` and surrounding ``gaps``."""
    values = col("values")
    gaps = col("gaps")
    scores = col("scores")
    df = with_expensive_column(
        df,
        "values",
        regexp_extract_all(null_to_empty("text"), lit(CANDIDATE_PATTERN), 0),
    )
    gaps_expr = when(size(values) > 0, split("text", CANDIDATE_PATTERN)).otherwise(
        array("text")
    )
    df = with_expensive_column(df, "gaps", gaps_expr)

    def extract_features(value: Column, index: Column) -> Column:
        # The variable name that a secret is assigned to may be long enough to be a candidate itself.
        return _build_features(
            value,
            concat_ws("", get(values, index - 1), gaps[index]),
            gaps[index + 1],
            col("path"),
        )

    df = df.withColumn("features", transform(values, extract_features))
    df = with_expensive_column(
        df,
        "scores",
        expr(f"transform(features, candidate -> {forest.sql('candidate')})"),
    )

    def build_finding(end: Column, index: Column) -> Column:
        length = F.length(values[index])
        score = scores[index]
        fields = {
            "start": end - length,
            "length": length,
            "score": score,
            "is_secret": score >= min_score,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def redact_and_append_gap(value: Column, index: Column) -> Column:
        return concat(
            when(scores[index] >= min_score, REDACTION).otherwise(value),
            gaps[index + 1],
        )

    end_offsets = running_totals(
        transform(values, lambda value, index: F.length(gaps[index]) + F.length(value))
    )
    redacted = concat(gaps[0], array_join(transform(values, redact_and_append_gap), ""))
    return df.withColumns(
        {"findings": transform(end_offsets, build_finding), "redacted": redacted}
    )


def _build_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    def contains_substring(text: Column, substrings: list[str]) -> Column:
        return text.rlike(f"(?i){'|'.join(substrings)}")

    def contains_word(text: Column, words: list[str]) -> Column:
        # Ignore words inside an address such as ann@example.com: they say nothing about a nearby candidate.
        return text.rlike(rf"(?i)(?<![\p{{L}}@])(?:{'|'.join(words)})(?![.@]?\p{{L}})")

    def build_feature_struct(left_context: Column) -> Column:
        length = F.length(value)
        dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
        features = {
            "length": length,
            "kind_transitions": safe_ratio(
                regexp_count(value, lit(_CHAR_CLASS_RUN_PATTERN)) - 1, length
            ),
            "digit_transitions": safe_ratio(
                regexp_count(value, lit(r"\d(?=[a-zA-Z])|[a-zA-Z](?=\d)")), length
            ),
            "case_transitions": safe_ratio(
                regexp_count(value, lit("[a-z][A-Z]")), length
            ),
            "standstills": safe_ratio(regexp_count(value, lit(r"(.)(?=\1)")), length),
            "dictionary_coverage": safe_ratio(
                count_matched_chars(value, f"(?i){dictionary_pattern}"), length
            ),
            "is_code": value.rlike(r"[<(\[{]|^\$|^[a-z]+\.[a-z_]+"),
            "has_issuer_prefix": value.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES)})"),
            "secret_path": contains_substring(path, SECRET_PATHS),
            "harmless_path": contains_substring(path, HARMLESS_PATHS),
            "secret_word_before": left_context.rlike(
                rf"(?i)(?:{'|'.join(SECRET_WORDS)})[\W_]*(?:is\W+)?$|://[^\s/]*:$"
            ),
            "password_word_before": left_context.rlike(
                r"(?i)(?:password|passwd|pwd)[\W_]*(?:is\W+)?$|://[^\s/]*:$"
            ),
            "harmless_word_before": contains_word(left_context, HARMLESS_WORDS),
            "harmless_word_after": contains_word(
                left(after, lit(_CONTEXT_CHARS)), HARMLESS_WORDS
            ),
        }
        return struct(
            *(feature.cast("double").alias(name) for name, feature in features.items())
        )

    return let(right(before, lit(_CONTEXT_CHARS)), build_feature_struct)
