"""Tests for the corpus queries and pipeline on the shared tables and a small edge-case corpus."""

import random
import re
import zlib
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, junk, prose
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows
from varve.expected import expected_sql
from varve.llm import queries, sharing
from varve.llm.documents import read_table

FOOTER = "Every page of this made-up site ends with the very same long line."


def write_corpus(output_dir, rows, labels=(), items=()):
    def write_table(name, records, **columns):
        records = [dict(zip(columns, record)) for record in records]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")

    int_type, str_type = pa.int64(), pa.string()
    extra_fields = dict.fromkeys(CONFLICTING_COLUMNS, str_type)
    doc_rows = [
        (n, text, n and "en", n and f"site{n % 3}", None, *extra_fields)
        for n, text in rows
    ]
    base_fields = {
        "doc_id": int_type,
        "text": str_type,
        "lang": str_type,
        "source": str_type,
        "n_chars": int_type,
    }
    write_table("documents", doc_rows, **base_fields, **extra_fields)
    write_table("labels", labels, doc_id=int_type, quality=pa.int32())
    write_table("benchmark", items, item_id=int_type, text=str_type)
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.near_duplicate_groups, queries.deduplicated_lines],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), expected_sql(query), medium_dir)


@pytest.mark.parametrize("query", [queries.source_mix, queries.formatted_chats])
def test_mixing_and_chat_formatting_use_only_built_in_functions(
    spark, medium_dir, query
):
    with patch.object(
        sharing, "materialize", wraps=sharing.materialize
    ) as materialize_spy:
        result_df = query(spark, medium_dir)
    assert result_df.count() > 0
    for df in (result_df, *(call.args[0] for call in materialize_spy.call_args_list)):
        assert not re.search(
            "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", get_physical_plan(df)
        )


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    rows = queries.quality_scores(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.predicted == row.quality for row in held_out) >= 0.98 * len(held_out)


def test_quality_rules_agree_with_labels(spark, medium_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, medium_dir).where(
        "NOT base_failed"
    )
    rows = verdicts_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert sum(row.kept == row.quality for row in rows) >= 0.98 * len(rows)


def test_language_model_is_fitted_only_on_training_fold(spark, medium_dir):
    rows = queries.language_model_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    train_rows = [row for row in rows if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert any(row.n_known < row.n_tokens for row in rows)


def test_contamination_flags_exactly_the_documents_containing_benchmark_text(
    spark, medium_dir
):
    items = [
        text
        for (text,) in collect_sorted_rows(
            read_table(spark, medium_dir, "benchmark"), "text"
        )
    ]
    docs = collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
    )
    assert actual == [
        (doc_id, any(item in text for item in items)) for doc_id, text in docs
    ]


def test_near_duplicate_groups_report_degree_not_group_size(spark, tmp_path):
    chain = [" ".join(f"w{n}" for n in range(start, start + 44)) for start in (0, 3, 6)]
    data_dir = write_corpus(
        tmp_path, [*enumerate([*chain, chain[2], "alone", None], 1)]
    )
    actual = collect_sorted_rows(
        queries.near_duplicate_groups(spark, data_dir).drop("n_shingles")
    )
    assert actual == [(1, 1, 1), (2, 1, 3), (3, 1, 2), (4, 1, 2), (5, 5, 0), (6, 6, 0)]


def test_flags_documents_over_token_limit(spark, small_dir):
    rows = queries.document_token_counts(spark, small_dir).collect()
    assert {(row.over_limit, row.n_tokens > 2048) for row in rows} == {
        (True, True),
        (False, False),
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.benchmark_contamination,
        queries.near_duplicate_groups,
        queries.document_token_counts,
        queries.quality_scores,
        queries.deduplicated_lines,
        queries.quality_rule_verdicts,
        queries.language_model_scores,
    ],
)
def test_blank_corpus_returns_one_row_per_document(spark, tmp_path, query):
    rows = [(1, None), (2, ""), (3, " \n")]
    data_dir = write_corpus(
        tmp_path, rows, labels=[(1, 0), (2, 1), (3, None)], items=rows
    )
    assert [row[0] for row in collect_sorted_rows(query(spark, data_dir))] == [1, 2, 3]


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    benchmark_text = prose(rng, 30)
    texts = {n: (prose if n % 5 else junk)(rng, 200) for n in range(1, 200)}
    labels = [(n, int(n % 5 != 0)) for n in range(1, 150)]
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in (1, 2, 3, 4, 6, 7)}
    texts |= {
        201: f"{texts[11]} again",
        202: texts[12],
        203: f"{prose(rng, 90)} {benchmark_text}",
    }
    data_dir = write_corpus(
        tmp_path, [*texts.items(), *EDGE_CASE_ROWS], labels, [(1, benchmark_text)]
    )

    docs_df, stage_outputs = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, sharing.store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(
            {row.doc_id: row for row in docs_df.collect() if row.doc_id in texts}
        )

    filtered, line_deduped, doc_deduped, decontaminated, sampled = stage_outputs
    assert set(filtered) == set(line_deduped) == {n for n in texts if n % 5}
    assert [n for n, row in line_deduped.items() if FOOTER in row.text] == [7]
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert set(line_deduped) - set(doc_deduped) == {201, 202}
    assert set(doc_deduped) - set(decontaminated) == {203}
    assert sampled and all(row == decontaminated[n] for n, row in sampled.items())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_pipeline_runs_without_labels_or_benchmark(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    assert set(collect_sorted_rows(result_df, "doc_id", "text")) <= set(rows)
