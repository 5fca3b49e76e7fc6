"""Queries that run each operator on its input table in a corpus folder, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, crc32, format_string

from rackledger.llm.chat_formatting import format_conversations
from rackledger.llm.corpus import has_table, read_table
from rackledger.llm.decontamination import find_leaks
from rackledger.llm.forest import Forest
from rackledger.llm.hard_negatives import mine_hard_negatives
from rackledger.llm.html_extraction import extract_main_text
from rackledger.llm.language_id import identify_languages, train_language_id_model
from rackledger.llm.lm_scoring import train_word_model, score_documents
from rackledger.llm.mixing import MixConfig, plan_mix
from rackledger.llm.quality import evaluate_quality, learn_quality_rules
from rackledger.llm.secret_scans import train_secret_filter, scan_secrets
from rackledger.llm.sentence_pieces import PieceModel, encode_pieces
from rackledger.llm.simhash import near_duplicate_groups
from rackledger.llm.spelling_variants import group_spellings, extract_words
from rackledger.llm.starter_findings import generate_synthetic_findings
from rackledger.llm.token_counts import Vocabulary, count_tokens

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_repeats=2)
PIECE_MODEL = "piece_bpe_32k.model"

# Rows whose id is a multiple of this value are the anchors for hard negative mining.
ANCHOR_STEP = 50


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text from each raw web page in ``pages``."""
    return extract_main_text(read_table(spark, source, "pages"))


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer: str = "byte_bpe_50k.json",
    context_tokens: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context window."""
    counts = count_tokens(
        read_table(spark, source, "documents"), Vocabulary.load(tokenizer)
    )
    over_limit = (col("n_tokens") > context_tokens).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_shortcut")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training to measure accuracy."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, of=3)
    predicted = identify_languages(
        docs, train_language_id_model(docs.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out a seventh of the documents."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=7)
    scored = score_documents(docs, train_word_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics and keep or reject each document using rules learned from the ``labels`` table."""
    docs = read_table(spark, source, "documents")
    return evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, source, "labels"))
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id among its near duplicates."""
    groups = near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Plan a mix of 150% of all words, cycling source weights 5, 2, 1 and sampling each word at most twice."""
    return plan_mix(read_table(spark, source, "documents"), TRAINING_MIX).drop(
        "document"
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Find the credentials in each document and redact them."""
    return scan_secrets(
        read_table(spark, source, "documents"), build_secret_filter(spark, source)
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report which items of the ``benchmark`` table each document contains, and where."""
    return find_leaks(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format the ``conversations`` for training, with a loss mask over the assistant's messages."""
    return format_conversations(read_table(spark, source, "conversations"))


def piece_ids(spark: SparkSession, source: str, model: str = PIECE_MODEL) -> DataFrame:
    """Encode each document as SentencePiece token ids."""
    return encode_pieces(read_table(spark, source, "documents"), PieceModel.load(model))


def piece_round_trip(
    spark: SparkSession, source: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return SHA-256 digests of the ids and decoded text."""
    encoded = encode_pieces(
        read_table(spark, source, "documents"), PieceModel.load(model), read_back=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def hard_negatives(
    spark: SparkSession, source: str, anchor_step: int = ANCHOR_STEP
) -> DataFrame:
    """Mine triplets of anchor, positive and hard negative from the labelled ``embeddings``."""
    return mine_hard_negatives(
        read_table(spark, source, "embeddings"), col("vec_id") % anchor_step == 0
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each longer word in the documents to a much more frequent spelling at edit distance 1, if one exists."""
    return group_spellings(extract_words(read_table(spark, source, "documents")))


def build_secret_filter(spark: SparkSession, folder: str) -> Forest:
    """Train the secret filter on the folder's ``reviewed_findings`` if it has both labels, else on synthetic ones."""
    if has_table(spark, folder, "reviewed_findings"):
        reviewed = read_table(spark, folder, "reviewed_findings")
        if reviewed.agg(count_distinct("is_secret")).first()[0] == 2:
            return train_secret_filter(reviewed)
    return train_secret_filter(generate_synthetic_findings(spark))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` puts a document in ``fold`` out of ``of`` folds. Null ids are in none."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
