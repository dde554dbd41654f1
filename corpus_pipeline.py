"""From raw documents to a training mix: filter, deduplicate, decontaminate and sample.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. It preserves all input columns, regardless of their names, and
returns an empty DataFrame for empty input.

    python corpus_pipeline.py <input directory> <new output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from varve.llm.decontamination import find_contaminated_texts
from varve.llm.documents import read_table, exclude_documents
from varve.llm.jaccard_join import drop_near_duplicates
from varve.llm.line_dedup import drop_repeated_lines
from varve.llm.mixing import sample_mixture
from varve.llm.quality_classifier import score_quality
from varve.llm.queries import MIX_TOKEN_SHARE, is_classifier_holdout, mix_margins
from varve.session import build_session, create_scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as an empty string."""
    train_labels = read_table(spark, sf_dir, "labels").where(~is_classifier_holdout())
    return exclude_documents(
        docs, score_quality(docs, train_labels).where("NOT accepted")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across many documents and recompute `n_chars`. No rows are dropped."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per cluster. Rows without an ID or words are not clustered."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text overlaps a benchmark item. Null and empty texts are kept."""
    return exclude_documents(
        docs, find_contaminated_texts(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions, dropping rows without words."""
    return sample_mixture(docs, mix_margins(), MIX_TOKEN_SHARE)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{create_scratch_folder(spark)}/{name}"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the Parquet tables documents, labels, benchmark"
    )
    parser.add_argument("output", help="new folder to write the training mix to")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
