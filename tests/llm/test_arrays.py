from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from tillgate.llm.arrays import (
    decode_varints,
    compress_uint64,
    encode_varints,
    decompress_uint64,
    rebatch_by_key,
)
from tillgate.llm.texts import split_words, iter_text_blocks


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_uint64_compression_round_trip(values):
    assert (
        decompress_uint64(compress_uint64(np.array(values, np.uint64))).tolist()
        == values
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**63 - 1) | st.sampled_from([127, 128, 2**56 - 1, 2**56]))
)
def test_varints_round_trip(values):
    assert (
        decode_varints(encode_varints(np.array(values, np.int64))[0]).tolist() == values
    )


@settings(deadline=None)
@given(st.lists(st.text("aA b\n\x00é", max_size=40), min_size=1, max_size=5))
def test_word_hashes_match_iff_words_match(texts):
    tokenized = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert tokenized.per_text.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, tokenized.hashes, strict=True)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 4), st.sampled_from([0, 20, 1000]))
def test_rebatching_does_not_split_key_groups(keys, batch_size, min_bytes):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [
        batch.column("key").to_pylist()
        for batch in rebatch_by_key(batches, "key", min_bytes)
    ]
    assert [key for batch in rebatched for key in batch] == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_oversized_text_gets_its_own_block():
    blocks = iter_text_blocks(
        [pa.record_batch({"text": ["ab", "cd", "x" * 9, "", "e"]})], max_bytes=4
    )
    assert [block.column("text").to_pylist() for block in blocks] == [
        ["ab", "cd"],
        ["x" * 9],
        ["", "e"],
    ]
