"""Tests for secret scanning. All credentials are fake; the random ones come from a seeded generator."""

import random
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import regex

from rackledger.llm.corpus import read_table
from rackledger.llm.forest import Forest, Split, fit_forest
from rackledger.llm.queries import secret_findings
from rackledger.llm.secret_scans import (
    CANDIDATE_PATTERN,
    DICTIONARY,
    HARMLESS_PATHS,
    HARMLESS_WORDS,
    ISSUER_PREFIXES,
    REDACTION,
    SECRET_PATHS,
    SECRET_WORDS,
    train_secret_filter,
    redact_secrets,
    scan_secrets,
)
from rackledger.llm.starter_findings import generate_synthetic_findings
from rackledger.session import create_small_dataframe
from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    records,
    to_sorted_tuples,
)
from tests.llm.corpus_builder import EDGE_CASE_ROWS, documents, generate_text

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits


def random_string(length: int, seed: int, alphabet: str = ALPHANUMERIC) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def generate_secrets(seed: int) -> list[tuple[str, str]]:
    """Return (template, secret) pairs, where each template has a placeholder for its secret."""
    key_lines = "\n".join(random_string(64, seed + line) for line in range(20))
    return [
        ('token = "{}"', random_string(40, seed, HEX)),
        ('TOKEN = "{}"!!', random_string(40, seed, HEX).upper()),
        ("DB_PASSWORD={}", random_string(14, seed)),
        ("aws_secret_access_key: {}", random_string(40, seed, ALPHANUMERIC + "+/")),
        ("log in with {} today", "ghp_" + random_string(36, seed)),
        ("the id {} works", "AKIA" + random_string(16, seed).upper()),
        ("mysql://root:{}@db.example.org/shop", random_string(16, seed)),
        (
            "-H 'Authorization: Bearer {}'",
            f"eyJ{random_string(30, seed)}.{random_string(60, seed + 1)}.{random_string(43, seed + 2)}",
        ),
        (
            "{}",
            f"-----BEGIN RSA PRIVATE KEY-----\n{key_lines}\n-----END RSA PRIVATE KEY-----",
        ),
    ]


def generate_false_positives(seed: int) -> list[str]:
    return [
        f"fixed in commit {random_string(40, seed, HEX)}.",
        f"sha256 checksum: {random_string(64, seed, HEX)}",
        "request "
        + "-".join(
            random_string(length, seed + length, HEX) for length in (8, 4, 4, 4, 12)
        ),
        'api_key = "YOUR_API_KEY_GOES_HERE"',
        "token: xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
        "new AbstractSingletonProxyFactoryBean()",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "see src/main/resources/templates/index",
    ]


def expected_findings(text: str, path: str, forest: Forest):
    """Yield (start, length, score) for each candidate, computing its features in pure Python."""

    def get_char_class(character: str) -> str:
        return (
            "a"
            if character.islower()
            else "A" if character.isupper() else "0" if character.isdigit() else "-"
        )

    def has_harmless_word(context: str) -> bool:
        words = regex.findall(
            r"(?<![\p{L}@])(md5|\p{L}++)(?![.@]?\p{L})", context.lower()
        )
        return any(word in HARMLESS_WORDS for word in words)

    prev_start = 0
    for match in regex.finditer(CANDIDATE_PATTERN, text):
        value, before = (
            match[0],
            text[max(match.start() - 32, prev_start) : match.start()],
        )
        transitions, prev_start = (
            Counter(
                get_char_class(left) + get_char_class(right)
                for left, right in pairwise(value)
            ),
            match.start(),
        )
        prefix = regex.sub(r"[\W_]*(is\W+)?$", "", before.lower())
        in_url = regex.search(r"://[^\s/]*:$", before)
        dictionary_words = regex.findall(
            "|".join(sorted(DICTIONARY, key=len, reverse=True)), value.lower()
        )
        counts = {
            "kind_transitions": sum(
                count for pair, count in transitions.items() if pair[0] != pair[1]
            ),
            "digit_transitions": sum(
                transitions[pair] for pair in ("0a", "0A", "a0", "A0")
            ),
            "case_transitions": transitions["aA"],
            "standstills": sum(left == right for left, right in pairwise(value)),
            "dictionary_coverage": sum(map(len, dictionary_words)),
        }
        features = {name: count / len(value) for name, count in counts.items()} | {
            "length": len(value),
            "is_code": bool(
                set(value) & set("<([{") or regex.match(r"\$|[a-z]+\.[a-z_]", value)
            ),
            "has_issuer_prefix": value.startswith(tuple(ISSUER_PREFIXES)),
            "secret_path": any(part in path for part in SECRET_PATHS),
            "harmless_path": any(part in path for part in HARMLESS_PATHS),
            "secret_word_before": prefix.endswith(tuple(SECRET_WORDS)) or bool(in_url),
            "password_word_before": prefix.endswith(("password", "passwd", "pwd"))
            or bool(in_url),
            "harmless_word_before": has_harmless_word(before),
            "harmless_word_after": has_harmless_word(text[match.end() :][:32]),
        }
        total = 0.0
        for node in forest.trees:
            while isinstance(node, Split):
                node = (
                    node.at_most
                    if features[node.feature] <= node.threshold
                    else node.above
                )
            total += node
        yield match.start(), len(value), total / len(forest.trees)


@pytest.fixture(scope="module")
def forest(spark) -> Forest:
    return train_secret_filter(generate_synthetic_findings(spark))


def test_redacts_unseen_secrets_and_preserves_false_positives(spark, forest):
    cases = [
        (template.format(value), template.format(REDACTION))
        for seed in range(30)
        for template, value in generate_secrets(seed)
    ]
    cases += [
        (line, line) for seed in range(30) for line in generate_false_positives(seed)
    ]
    cases = [
        [
            f"{generate_text(9, seed)} 🙂\n{line} {generate_text(9, -seed)}"
            for line in case
        ]
        for seed, case in enumerate(cases)
    ]
    rows = [(doc_id, text, "web") for doc_id, (text, _) in enumerate(cases)]
    scanned_rows = records(
        scan_secrets(documents(spark, rows, DOCUMENTS_SCHEMA), forest)
    )
    assert all(row["n_candidates"] >= 1 for row in scanned_rows)
    for has_secret in (True, False):
        class_rows = [
            row
            for row in scanned_rows
            if (REDACTION in cases[row["doc_id"]][1]) == has_secret
        ]
        assert (
            np.mean([row["redacted"] == cases[row["doc_id"]][1] for row in class_rows])
            >= 0.97
        )


def test_unrelated_harmless_word_does_not_suppress_redaction(spark, forest):
    contexts = [
        "ann@mail.example.com",
        "see example.org",
        "after the commit,",
        "it is public.\n",
        "stack trace:",
    ]
    templates = [f'{context} token = "{{}}" {context}' for context in contexts] * 20
    rows = [
        (seed, template.format(random_string(40, seed, HEX)), "web")
        for seed, template in enumerate(templates)
    ]
    scanned_df = scan_secrets(documents(spark, rows, DOCUMENTS_SCHEMA), forest).select(
        "doc_id", "redacted"
    )
    assert sorted(to_sorted_tuples(scanned_df)) == [
        (seed, template.format(REDACTION)) for seed, template in enumerate(templates)
    ]


def test_detects_user_chosen_passwords_across_assignment_syntaxes(spark, forest):
    templates = [
        'password = "{}"',
        "password: {}",
        'password    = "{}"',
        "'password' => '{}'",
        "<password>{}</password>",
    ]
    passwords = [
        "Welcome@12345",
        "correcthorsebatterystaple",
        "Tr0ub4dor&3",
        random_string(14, 3),
    ]
    cases = [
        (template.format(password), template.format(REDACTION))
        for template in templates
        for password in passwords
    ]
    cases += [
        (line, line)
        for line in (
            "password: ${DB_PASSWORD}",
            "password = config.get_password()",
            "pwd=********",
        )
    ]
    rows = [(doc_id, text, "config/prod.env") for doc_id, (text, _) in enumerate(cases)]
    rows.append((len(cases), "password: correcthorsebatterystaple", "docs/guide.md"))
    scanned_df = scan_secrets(documents(spark, rows, DOCUMENTS_SCHEMA), forest).select(
        "doc_id", "redacted"
    )
    assert to_sorted_tuples(scanned_df) == list(
        enumerate([*(redacted for _, redacted in cases), rows[-1][1]])
    )


def test_findings_match_reference_implementation(spark, forest):
    lines = (
        [template.format(value) for template, value in generate_secrets(1)]
        + generate_false_positives(1)
        + [generate_text(5, 1), "an example, é🙂"]
    )
    rng = random.Random(2)
    paths = ["web", "config/prod.env", "tests/a.py"]
    rows = [
        (doc_id, rng.choice(" \n").join(rng.choices(lines, k=6)), rng.choice(paths))
        for doc_id in range(100)
    ]
    expected = [
        (doc_id, *finding)
        for doc_id, text, path in rows
        for finding in expected_findings(text, path, forest)
    ]
    threshold = sorted(score for *_, score in expected)[len(expected) // 2]
    scanned_df = scan_secrets(
        documents(spark, rows, DOCUMENTS_SCHEMA), forest, min_score=threshold
    )
    findings_df = scanned_df.selectExpr("doc_id", "inline(findings)")
    assert_same_rows(findings_df, [(*row, row[-1] >= threshold) for row in expected])


def test_findings_locate_every_secret_in_long_text(spark, forest):
    values = [random_string(40, seed, HEX) for seed in range(2000)]
    text = generate_text(50_000, 0) + "".join(
        f' é🙂 secret="{value}"' for value in values
    )
    scanned_df = scan_secrets(documents(spark, [(1, text)], DOCUMENTS_SCHEMA), forest)
    (row,) = records(scanned_df)
    assert [
        text[finding["start"] :][: finding["length"]] for finding in row["findings"]
    ] == values
    assert row["n_secrets"] == len(values) and "Exchange" not in get_executed_plan(
        scanned_df
    )


def test_redaction_changes_only_texts_with_secrets(spark, forest):
    pathological_rows = [
        (9, "a" * 200_000),
        (10, "-----BEGIN PRIVATE KEY----- " * 5000),
    ]
    clean_rows = [(*row, None, -1) for row in EDGE_CASE_ROWS + pathological_rows]
    secret_row = (None, f'token = "{random_string(40, 1, HEX)}"', None, 50)
    redacted_row = (None, f'token = "{REDACTION}"', None, 20)
    redacted_df = redact_secrets(
        documents(
            spark, [*clean_rows, secret_row, secret_row, redacted_row], DOCUMENTS_SCHEMA
        ),
        forest,
    )
    assert_same_rows(
        redacted_df,
        documents(
            spark,
            [*clean_rows, redacted_row, redacted_row, redacted_row],
            DOCUMENTS_SCHEMA,
        ),
    )
    assert scan_secrets(documents(spark, [], DOCUMENTS_SCHEMA), forest).isEmpty()


def test_filter_learns_harmless_path_from_labeled_findings(spark):
    paths = ["deploy/prod.env", "tests/fixtures.py"]
    findings = [
        (random_string(32, seed), "key=", None, paths[seed % 2], seed % 2 == 0)
        for seed in range(300)
    ]
    model = train_secret_filter(
        create_small_dataframe(spark, [*findings, (None,) * 5], FINDINGS_SCHEMA)
    )
    docs_df = documents(
        spark,
        [
            (doc_id, f"key={random_string(32, 999)}", path)
            for doc_id, path in enumerate(paths)
        ],
        DOCUMENTS_SCHEMA,
    )
    assert to_sorted_tuples(
        scan_secrets(docs_df, model).select("doc_id", "n_secrets")
    ) == [(0, 1), (1, 0)]
    with pytest.raises(ValueError, match="both"):
        train_secret_filter(create_small_dataframe(spark, [], FINDINGS_SCHEMA))


def test_forest_sql_is_accurate_on_held_out_examples(spark):
    points = np.random.default_rng(0).random((3000, 3))
    labels = (points[:, 0] > 0.5) ^ (points[:, 1] > 0.3)
    model = fit_forest(
        ["x", "y", "noise"], points[:2000], labels[:2000], trees=8, depth=6
    )
    rows = [
        (*point, label)
        for point, label in zip(points[2000:].tolist(), labels[2000:].tolist())
    ]
    held_out_df = create_small_dataframe(
        spark, rows, "x double, y double, noise double, label boolean"
    ).alias("point")
    assert (
        held_out_df.selectExpr(
            f"avg(int(({model.sql('point')} > 0.5) = label))"
        ).first()[0]
        > 0.95
    )


def test_redacts_exactly_the_secret_tokens_in_sample_data(spark, sample):
    scanned_df = secret_findings(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    expected = (
        f"""regexp_replace(text, '(?i)(?<=token = ")[0-9a-f]{{40}}', '{REDACTION}')"""
    )
    n_mismatches, n_secrets = scanned_df.selectExpr(
        f"count_if(redacted != {expected})", "sum(n_secrets)"
    ).first()
    assert n_mismatches == 0 < n_secrets
