"""Tests for the named queries and the corpus pipeline against the recorded tables."""

import re
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loadbay.llm import queries
from loadbay.llm.queries_sql import EXACT_DUPLICATES_SQL
from loadbay.storage import materialize
from tests.compare import assert_same_result, collect_sorted_rows, run_sql
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="module")
def recorded(data_dir) -> list[tuple]:
    documents_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    return sorted(zip(*documents_table.to_pydict().values()))


@pytest.fixture(scope="module")
def items(data_dir) -> list[str]:
    return pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()


def test_exact_duplicates_match_reference_sql(spark, data_dir):
    assert_same_result(
        queries.exact_copies(spark, data_dir), run_sql(EXACT_DUPLICATES_SQL, data_dir)
    )


def test_language_id_is_accurate_on_holdout_set(spark, data_dir, recorded):
    predictions = collect_sorted_rows(
        queries.document_languages(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[1] for row in predictions] == [
        zlib.crc32(b"%d" % row[0]) % 3 == 1 for row in recorded
    ]
    is_correct = [
        row[2] == labelled_row[2]
        for row, labelled_row in zip(predictions, recorded)
        if row[1]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_detects_benchmark_contamination(spark, data_dir, recorded, items):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    benchmark_pattern = re.compile("|".join(map(normalize, items)))
    expected = [
        (doc_id, bool(benchmark_pattern.search(normalize(text))))
        for doc_id, text, _ in recorded
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_each_stage_removes_its_target_document(spark, data_dir, recorded, items):
    # Inject synthetic documents derived from the recorded texts.
    text = max(
        (text for _, text, _ in recorded), key=lambda text: len(set(text.split()))
    )
    reversed_text = " ".join(text.split()[::-1])
    subsampled_text = " ".join(text.split()[::2])
    injected_docs = {
        "language_id": (10**6, "漢字 " * 200),
        "exact_dedup": (10**6 + 1, reversed_text),
        "kept": (10**6 + 2, reversed_text),
        "simhash_near_dedup": (10**6 + 3, f"{reversed_text} more"),
        "decontamination": (10**6 + 4, f"{subsampled_text} {items[0]}"),
    }
    docs_df = documents(
        spark, [*recorded[:150], *injected_docs.values(), *EDGE_CASE_DOCUMENTS]
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        injected_docs.pop(name, None)
        remaining_df = (
            docs_df.filter("doc_id BETWEEN 1000000 AND 2000000")
            .select("doc_id")
            .distinct()
        )
        assert collect_sorted_rows(remaining_df) == [
            (doc_id,) for doc_id, _ in injected_docs.values()
        ]
    assert docs_df.select("doc_id").distinct().count() > 135


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{data_dir}/{name}").slice(0, 0), tmp_path / name)
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id"
        )
        == []
    )
