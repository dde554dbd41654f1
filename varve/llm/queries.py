"""Queries that run each operator with its default settings on the tables in a data directory.

documents       doc_id, text, lang, source, n_chars
labels          doc_id, quality
benchmark       item_id, text
pages           page_id, url
conversations   conv_id, turn, role, text
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, sha2, zeroifnull

from varve.llm.chat import format_chats
from varve.llm.decontamination import summarise_overlaps
from varve.llm.documents import in_fold, read_table, with_decisions
from varve.llm.jaccard_join import link_documents
from varve.llm.language_model import LanguageModel
from varve.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from varve.llm.mixing import Margin, calibrate_sampling, minhash_topic
from varve.llm.quality_classifier import score_quality
from varve.llm.quality_rules import apply_rules
from varve.llm.token_counts import count_tokens
from varve.llm.url_filter import ALLOW, BLOCK, apply_url_rules

MIX_TOKEN_SHARE = 0.5
N_TOPICS = 8
TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Host, path and verdict.
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def mix_margins() -> dict[str, Margin]:
    """Return margins that upweight small sources and topics, and small languages less strongly."""
    return {
        "topic": Margin(minhash_topic(N_TOPICS), exponent=0.5),
        "lang": Margin("lang", exponent=0.7),
        "source": Margin("source", exponent=0.5),
    }


def is_classifier_holdout() -> Column:
    return in_fold(folds=5, fold=0)


def is_language_model_holdout() -> Column:
    return in_fold(folds=7, fold=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a balanced half of the corpus."""
    mixed = calibrate_sampling(
        read_table(spark, data_dir, "documents"), mix_margins(), MIX_TOKEN_SHARE
    )
    return mixed.select(
        "row.doc_id",
        "cell.source",
        "cell.lang",
        "cell.topic",
        "n_tokens",
        "probability",
        "sampled",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of a longer one."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and allow/block verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "row.page_id", "host", "path", "rule", "verdict"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, overlap count and longest overlap."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    overlaps = summarise_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return with_decisions(docs, overlaps).select(
        "row.doc_id",
        isnotnull("n_overlaps").alias("contaminated"),
        *(zeroifnull(name).alias(name) for name in ("n_overlaps", "longest_overlap")),
        "first_item",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of similar documents."""
    linked = link_documents(read_table(spark, data_dir, "documents"), count_links=True)
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.drop("text_hash").withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained on 80% of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~is_classifier_holdout())
    return score_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        is_classifier_holdout().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop frequently duplicated lines, returning per-document counts and the remaining text's hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the isolation forest."""
    verdicts = apply_rules(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.train(docs.where(~is_language_model_holdout()))
    return model.score(docs).select(
        "doc_id",
        is_language_model_holdout().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
