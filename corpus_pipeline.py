"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory, from which it reads any other
tables it needs. Every stage except the last preserves its input columns, regardless of their names. Texts are never
truncated, all columns are nullable, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rackledger.llm.corpus import read_table
from rackledger.llm.decontamination import drop_contaminated
from rackledger.llm.mixing import mix_sources
from rackledger.llm.quality import drop_low_quality, learn_quality_rules
from rackledger.llm.queries import TRAINING_MIX, build_secret_filter
from rackledger.llm.secret_scans import redact_secrets
from rackledger.llm.simhash import drop_near_duplicates
from rackledger.scratch import materialize_with_cleanup, release
from rackledger.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the static quality rules or the rules learned from ``labels``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Identical rows count as duplicates, as do all null and empty texts. Null ids sort last, and ties are broken by hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null and empty texts are unchanged."""
    return redact_secrets(docs, build_secret_filter(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute the text ``spans`` each document contributes to the training mix, with their shard assignments.

    Returns one row per input row. Null and empty texts get no spans, and a null source is treated as its own source.
    """
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
