import random

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm.token_store import TokenShard, TokenStore
from loadbay.llm.tokenizing import Encoding
from loadbay.llm.wavelet import WaveletMatrix
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    documents_with_ids,
    generate_text,
)


@pytest.fixture(scope="module")
def encoding() -> Encoding:
    return Encoding.from_file("word_bpe_49k.json", end_id=2)


@settings(deadline=None)
@given(
    st.sampled_from([1, 63, 64, 65, 512, 3000]),
    st.sampled_from([1, 2, 3, 256, 257, 70_000]),
)
def test_wavelet_matrix_queries_match_numpy_array(size, vocab_size):
    ids = np.random.default_rng(size).integers(vocab_size, size=size).astype(np.uint32)
    serialized = TokenShard(
        np.array([1]), np.array([size]), WaveletMatrix.of(ids)
    ).to_bytes()
    matrix = TokenShard.from_bytes(serialized).tokens
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token_id in {*ids[:4].tolist(), vocab_size}:
        assert (
            matrix.positions(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id) == (ids == token_id).sum()
        assert matrix.count(token_id, size // 2) == (ids[: size // 2] == token_id).sum()


def test_rejects_corrupt_shard():
    ids = np.random.default_rng(0).integers(50, size=999)
    serialized = TokenShard(
        np.array([1]), np.array([999]), WaveletMatrix.of(ids)
    ).to_bytes()
    # The shard is corrupted on purpose.
    with pytest.raises(zstandard.ZstdError):
        TokenShard.from_bytes(
            serialized[:-20] + bytes([serialized[-20] ^ 1]) + serialized[-19:]
        )
    with pytest.raises(ValueError, match="not a token shard"):
        TokenShard.from_bytes(serialized[1:])


def test_store_round_trips_and_searches_corpus(spark, folder, encoding):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(encoding.definition)
    rows = [
        (doc_id, generate_text(rng, 40)) for doc_id in rng.sample(range(10**6), 150)
    ] + EDGE_CASE_DOCUMENTS
    TokenStore.write(documents(spark, rows), folder / "a store 100%", encoding, 3000)
    store = TokenStore(folder / "a store 100%")
    corpus_tokens, expected_docs = [], []
    for doc_id, text in documents_with_ids(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected_docs.append(
            (doc_id, len(corpus_tokens), len(ids), np.array(ids, "<u4").tobytes())
        )
        corpus_tokens += [
            (token_id, doc_id, offset) for offset, token_id in enumerate(ids)
        ]
    assert collect_sorted_rows(store.documents()) == expected_docs

    shards = store.manifest().collect()
    assert len(shards) > 8
    assert sum(shard.file_bytes for shard in shards) < len(corpus_tokens)
    start = len(corpus_tokens) - 3000
    target_id = corpus_tokens[-500][0]
    assert collect_sorted_rows(store.tokens_between(start, len(corpus_tokens) + 9)) == [
        (position, corpus_tokens[position][0])
        for position in range(start, len(corpus_tokens))
    ]
    occurrences = [
        (position, *token[1:])
        for position, token in enumerate(corpus_tokens)
        if token[0] == target_id
    ]
    assert collect_sorted_rows(store.occurrences(target_id)) == occurrences
    assert collect_sorted_rows(store.counts([target_id, 10**6])) == [
        (target_id, len(occurrences)),
        (10**6, 0),
    ]


def test_empty_corpus_produces_empty_store(spark, folder, encoding):
    store = TokenStore.write(documents(spark, []), folder / "store", encoding)
    assert (
        collect_sorted_rows(store.documents())
        == collect_sorted_rows(store.occurrences(2))
        == []
    )
