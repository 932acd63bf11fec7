import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from loadbay.llm.arrays import slice_batches, split_words
from loadbay.llm.packed import pack, unpack


@given(
    st.lists(
        arrays(st.sampled_from(["?", "u1", "<i4", "<u8", "<f8"]), st.integers(0, 20))
    )
)
def test_pack_round_trip_preserves_dtypes_and_bytes(input_arrays):
    unpacked = unpack(pack(*input_arrays))
    assert [array.dtype for array in unpacked] == [
        array.dtype for array in input_arrays
    ]
    assert [array.tobytes() for array in unpacked] == [
        array.tobytes() for array in input_arrays
    ]


@given(st.lists(st.text("ab é\t\n\x0b\x1c ")))
def test_splits_words_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@given(st.lists(st.text(max_size=30)), st.integers(1, 50))
def test_slices_preserve_rows_and_exceed_size_by_at_most_one_row(texts, size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [chunk["text"].to_pylist() for chunk in slice_batches([batch], size=size)]
    assert sum(chunks, []) == texts
    assert all(chunk and len("".join(chunk[:-1]).encode()) <= size for chunk in chunks)
