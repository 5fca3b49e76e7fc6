"""End-to-end pipeline tests on a synthetic corpus. The credential it contains is fake."""

import hashlib

import pytest

import corpus_pipeline
from rackledger.llm.secret_scans import REDACTION
from rackledger.scratch import materialize
from rackledger.session import create_small_dataframe
from tests.comparing import records, to_sorted_tuples
from tests.llm.corpus_builder import documents, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(30, 1000)
TOKEN = hashlib.sha1(b"made up").hexdigest()

CLEAN_ROWS = [
    *((doc_id, generate_text(200, doc_id)) for doc_id in range(20)),
    (None, generate_text(99, 20)),
    (21, generate_text(30_000, 21)),
]
ROW_WITH_SECRET = (22, f'{generate_text(99, 22)} token = "{TOKEN}"')
DROPPED_BY_STAGE = [
    [
        (30, None),
        (31, ""),
        (None, None),
        *(
            (seed, generate_text(99, seed).replace(" ", " | "))
            for seed in range(32, 38)
        ),
    ],
    [CLEAN_ROWS[0], (40, CLEAN_ROWS[1][1]), (41, CLEAN_ROWS[-1][1].upper() + " more")],
    [(50, f"{generate_text(99, 50)} {BENCHMARK_ITEM} {generate_text(99, 51)}")],
    [],
]


def corpus(spark, rows: list[tuple]):
    return documents(
        spark,
        [(*row, None, (None, "a", "b")[i % 3]) for i, row in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(36)]
    create_small_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    corpus(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    rows = [
        *CLEAN_ROWS,
        ROW_WITH_SECRET,
        *(row for dropped in DROPPED_BY_STAGE for row in dropped),
    ]
    docs_df = input_df = corpus(spark, rows)
    *filters, (_, mix) = corpus_pipeline.STAGES
    for (_, stage), dropped in zip(filters, DROPPED_BY_STAGE, strict=True):
        docs_df = materialize(stage(spark, docs_df, folder))
        for row in dropped:
            rows.remove(row)
        assert docs_df.dtypes == input_df.dtypes and to_sorted_tuples(
            docs_df.select("doc_id")
        ) == to_sorted_tuples(row[:1] for row in rows)
    expected_texts = dict(
        [*CLEAN_ROWS, (22, ROW_WITH_SECRET[1].replace(TOKEN, REDACTION))]
    )
    assert dict(to_sorted_tuples(docs_df.select("doc_id", "text"))) == expected_texts

    mixed_rows = records(mix(spark, docs_df, folder))
    assert sum(row["taken"] for row in mixed_rows) == pytest.approx(
        1.5 * sum(row["size"] for row in mixed_rows), abs=200
    )
    assert all(
        span["text"] in expected_texts[row["doc_id"]]
        for row in mixed_rows
        for span in row["spans"]
    )


def test_empty_corpus_passes_through_all_stages(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
