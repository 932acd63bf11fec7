import hashlib
import random
from collections import defaultdict
from contextlib import closing
from unittest.mock import Mock

import pytest

from loadbay.llm import extendible_hash
from loadbay.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from loadbay.llm.extendible_hash import IndexReader, IndexWriter
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, documents_with_ids

ROWS = [
    *((doc_id, f"Text {doc_id % 150}") for doc_id in range(200)),
    *((doc_id, "A THIRD of all rows") for doc_id in range(200, 310)),
    (400, "É"),
    (401, "é"),
    (402, "text 7 "),
    *EDGE_CASE_DOCUMENTS,
]


def test_index_splits_buckets_and_resolves_hash_collisions(tmp_path, monkeypatch):
    monkeypatch.setattr(extendible_hash, "SEGMENT_BYTES", 500)
    rng = random.Random(3)
    path = str(tmp_path / "range")
    keys = [rng.getrandbits(63) for _ in range(300)]
    keys_by_text = {f"text {i}".encode(): keys[i % 300] for i in range(900)}
    writer = IndexWriter(path, bucket_keys=4)
    for first_id in (1000, 0):
        for i, (text, key) in enumerate(keys_by_text.items()):
            writer.add(key, bytes(32), text, first_id + i, copies=2)
    writer.save()
    assert writer.depth >= 7
    assert len(list(writer.entries())) == 900
    with closing(IndexReader(path)) as reader:
        entries = [reader.find(key, text) for text, key in keys_by_text.items()]
        assert [(e.keep_id, e.group_size) for e in entries] == [
            (1000 + n, 4) for n in range(900)
        ]
        assert reader.find(keys[0], b"text 1") is None


def test_frequently_compared_text_is_read_only_once(tmp_path, monkeypatch):
    read_spy = Mock(wraps=extendible_hash.read_file)
    monkeypatch.setattr(extendible_hash, "read_file", read_spy)
    monkeypatch.setattr(extendible_hash, "SEGMENT_BYTES", 500)
    writer = IndexWriter(str(tmp_path / "range"), bucket_keys=4)
    for i in range(1, 300):
        writer.add(0, bytes(32), b"a common text", i, copies=1)
        writer.add(i, bytes(32), f"text {i}".encode(), -i, copies=1)
    assert [e.group_size for e in writer.entries() if e.key == 0] == [299]
    assert read_spy.call_count == 1


@pytest.mark.parametrize("key_bits", [63, 4])
def test_groups_duplicates_by_normalized_bytes_despite_hash_collisions(
    spark, folder, key_bits
):
    corpus_df = documents(spark, ROWS)
    ids_by_text = defaultdict(list)
    for doc_id, text in documents_with_ids(ROWS):
        ids_by_text[text.encode().lower()].append(doc_id)
    index = TextIndex.build(
        corpus_df, folder / "index", bucket_keys=2, key_bits=key_bits
    )
    assert collect_sorted_rows(
        find_exact_duplicates(corpus_df, index).drop("text_hash")
    ) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
    incoming_df = documents(
        spark, [(1, "TEXT 3"), (2, "text 3"), (3, "a new text"), (4, None)]
    )
    matched_df = TextIndex.open(folder / "index").find(incoming_df)
    assert collect_sorted_rows(matched_df, "doc_id", "keep_id") == [
        (1, 153),
        (2, 153),
        (4, -3),
    ]


def test_keeps_one_full_row_per_distinct_text(spark):
    rows = [*ROWS, (5, "another text under a used id")]
    corpus_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(corpus_df)
    last_row_by_text = {
        text.encode().lower(): (doc_id, text)
        for doc_id, text in documents_with_ids(rows)
    }
    assert deduped_df.dtypes == corpus_df.dtypes
    expected = sorted((*row, "extra") for row in last_row_by_text.values())
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_exact_duplicates(documents(spark, []))) == []
