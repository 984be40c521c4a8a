"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, source), `benchmark` (item_id, text) and `labels`
(doc_id, toxic). The results are audit reports, which summarize an operator's texts, spans or IDs
as counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm.decontamination import find_contamination
from churnmart.llm.documents import fold_id, read_table
from churnmart.llm.near_duplicates import NearDuplicateRule, find_near_duplicates
from churnmart.llm.packing import pack_documents
from churnmart.llm.personal_data import (
    PII_KINDS,
    STRICT_GENERATORS,
    PersonalDataScanner,
)
from churnmart.llm.ppm import PpmModel
from churnmart.llm.quality import evaluate_documents
from churnmart.llm.repeated_substrings import remove_repeats
from churnmart.llm.secret_scan import SecretScanner
from churnmart.llm.token_counts import count_tokens
from churnmart.llm.tokenizing import tokenizer_path
from churnmart.llm.toxicity import ToxicityModel
from churnmart.llm.unigram import unigram_scores

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"

# The fold whose toxicity labels are held out for evaluation.
EVALUATION_FOLD = 0


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 80% similarity of two-word shingle sets."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, NearDuplicateRule(shingle_words=2))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed `max_tokens`."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and from which
    items. A document is contaminated if the overlap is at least 5%.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and position in the packed 1,024-token sequences."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating substrings of at least 100 bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and the digest of its redacted text."""
    scan_results = SecretScanner.starter(spark).scan(
        read_table(spark, data_dir, "documents")
    )
    return scan_results.select(
        "doc_id",
        F.col("n_candidates").cast("long"),
        F.array_size("secrets").cast("long").alias("n_secrets"),
        _format_spans(F.col("secrets")).alias("spans"),
        F.sha2("text", 256).alias("redacted_sha256"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host pass the rules."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the strict-rule matches."""

    def count_strict_spans(kind: str) -> Column:
        matching_spans = F.filter("strict_spans", lambda span: span["kind"] == kind)
        return F.array_size(matching_spans).cast("long").alias(f"n_{kind}")

    scan_results = PersonalDataScanner.starter(spark).scan(
        read_table(spark, data_dir, "documents")
    )
    return scan_results.select(
        "doc_id",
        *(count_strict_spans(rule.kind) for rule in STRICT_GENERATORS),
        F.sha2(_format_spans(F.col("strict_spans")), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, held_out_fold: int = 1
) -> DataFrame:
    """Return each document's log10 probability under a PPM model (`score`) and a unigram baseline
    (`base_score`), both trained on the documents outside `held_out_fold`.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold_id() == held_out_fold
    train_docs = docs.filter(~is_held_out)
    baseline = unigram_scores(docs, train_docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    return baseline.join(PpmModel.train(train_docs).score(docs), "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    return model.classify(docs).select(
        "doc_id",
        (fold_id() == EVALUATION_FOLD).alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(fold_id() != EVALUATION_FOLD)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by start and then kind."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            F.array_position(F.lit(PII_KINDS), span["kind"]).alias("kind"),
            F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("entry"),
        )

    return F.array_join(F.sort_array(F.transform(spans, with_sort_key))["entry"], ",")
