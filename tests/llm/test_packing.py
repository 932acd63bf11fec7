import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from loadbay.llm import tokenizing
from loadbay.llm.packing import (
    assemble_sequences,
    pack_documents,
    shortest_pack_first,
    with_checksums,
)
from loadbay.llm.tokenizing import Encoding
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    documents_with_ids,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"aZé İ\n\t,.!'s1\u00a0\u0301\u2003\x1c\x85漢🙂Σ",
    "  ",
    "'ll",
    "<|endoftext|>",
    " the",
]


@cache
def load(name: str) -> tuple[Encoding, Tokenizer]:
    encoding = Encoding.from_file(name, end_id=0)
    return encoding, Tokenizer.from_str(encoding.definition)


def assert_matches_tokenizer(
    encoding: Encoding, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoding.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_matches_tokenizer(*load(name), texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(load("byte_bpe_50k.json")[0].definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_tokenizer(
        Encoding(tokenizer.to_str(), 0), tokenizer, ["One, two.\nThree", ""]
    )


def test_special_tokens_can_be_encoded_as_plain_text():
    encoding = Encoding.from_file("byte_bpe_50k.json", end_id=0, specials_as_text=True)
    tokenizer = Tokenizer.from_str(encoding.definition)
    tokenizer.encode_special_tokens = True
    assert_matches_tokenizer(
        encoding, tokenizer, ["It ends with <|endoftext|>, they say."]
    )


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 10)
    for text in ("some words here", "here are other words"):
        assert_matches_tokenizer(*load("byte_bpe_50k.json"), [text])


@given(st.lists(st.integers(1, 24), max_size=200))
def test_packing_plan_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 24:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    plan = shortest_pack_first(Counter(lengths), 24, max_padding=1)
    packs = [
        [part.length for part in pattern]
        for pattern, count in plan
        for _ in range(count)
    ]
    assert sorted(map(sum, packs)) == sorted(pack_sizes)
    assert sorted(length for pack in packs for length in pack) == sorted(lengths)
    assert len(plan) <= 3 * 24


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**9)))
def test_zero_max_padding_minimizes_sequence_count(histogram):
    total_tokens = sum(length * count for length, count in histogram.items())
    plan = shortest_pack_first(histogram, 24, max_padding=0)
    pack_sizes = [
        (sum(part.length for part in pattern), count) for pattern, count in plan
    ]
    assert all(size <= 24 for size, _ in pack_sizes)
    assert sum(size * count for size, count in pack_sizes) == total_tokens
    assert sum(count for _, count in pack_sizes) == -(-total_tokens // 24)


@pytest.mark.parametrize(("width", "common_length"), [(2, 4), (2, 59), (4, 59)])
def test_packs_each_token_exactly_once_with_high_utilization(
    spark, width, common_length
):
    rng, (encoding, tokenizer) = random.Random(1), load("byte_bpe_50k.json")
    encoding = replace(encoding, id_bytes=width)
    rows = [(doc_id, generate_text(rng, rng.randint(1, 60))) for doc_id in range(200)]
    rows += [
        (doc_id, " a" * common_length) for doc_id in range(200, 500)
    ] + EDGE_CASE_DOCUMENTS
    packed_df = pack_documents(documents(spark, rows), encoding, capacity=100)
    chunks = collect_sorted_rows(packed_df)
    expected = []
    actual = []
    for doc_id, text in documents_with_ids(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected += [(doc_id, len(ids), *token) for token in enumerate(ids)]
    for doc_id, start, length, doc_tokens, ids, _, _ in chunks:
        tokens = zip(
            range(start, start + length), np.frombuffer(ids, f"<u{width}"), strict=True
        )
        actual += [(doc_id, doc_tokens, *token) for token in tokens]
    assert sorted(actual) == sorted(expected)
    assert any(start % 100 for _, start, *_ in chunks) == (common_length > 50)
    for ids, checksum in collect_sorted_rows(
        with_checksums(packed_df, encoding), "token_ids", "ids_crc32"
    ):
        assert checksum == zlib.crc32(
            np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()
        )

    sequence_bytes = defaultdict(bytes)
    for *_, ids, sequence, offset in sorted(chunks, key=lambda chunk: chunk[5:]):
        assert width * offset == len(sequence_bytes[sequence])
        sequence_bytes[sequence] += ids
    assert list(sequence_bytes) == list(range(len(sequence_bytes)))
    assert max(map(len, sequence_bytes.values())) == 100 * width
    assert sum(map(len, sequence_bytes.values())) > 0.99 * 100 * width * len(
        sequence_bytes
    )

    for sequence in assemble_sequences(
        packed_df, encoding, pad_id=7, capacity=100
    ).collect():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert (
            sequence.token_ids
            == sequence_bytes[sequence.sequence_id] + b"\7\0\0\0"[:width] * padding
        )
        assert sum(sequence.lengths) == sequence.n_tokens
    assert (
        collect_sorted_rows(
            pack_documents(documents(spark, rows[::-1], 2), encoding, 100)
        )
        == chunks
    )


def test_power_of_two_length_sequence_is_not_padded(spark):
    encoding = load("byte_bpe_50k.json")[0]
    packed_df = pack_documents(documents(spark, [(1, None), (2, "")]), encoding)
    assert collect_sorted_rows(
        assemble_sequences(packed_df, encoding, pad_id=7), "token_ids"
    ) == [(bytes(4),)]


def test_empty_corpus_produces_no_chunks(spark):
    packed_df = pack_documents(documents(spark, []), load("byte_bpe_50k.json")[0])
    assert collect_sorted_rows(packed_df, "doc_id", "sequence_id", "offset") == []
