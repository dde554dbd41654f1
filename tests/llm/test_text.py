"""The array helpers agree with plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower, split_words
from varve.llm.arrays import RaggedArray
from varve.llm.text import split_batches, hash_words, encode_utf8

TEXTS = st.lists(
    st.none() | st.text("abAB é\t\n\x00\x1f\u00a0", max_size=60), min_size=1
)
ROWS = st.lists(st.lists(st.integers(0, 5), max_size=6), min_size=1)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(encode_utf8(pa.array(["before", *texts], pa.string())[1:]))
    words = [split_words(ascii_lower(text or "")) for text in texts]
    assert hashed.lengths.tolist() == list(map(len, words))
    flat_words = sum(words, [])
    hashes = hashed.values.tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@settings(database=None, deadline=None)
@given(ROWS)
def test_ragged_rows_behave_like_lists(rows):
    ragged = RaggedArray.of_arrow(pa.array(rows, pa.list_(pa.int64())))
    assert ragged.total(ragged.values).tolist() == list(map(sum, rows))
    assert ragged.distinct().to_arrow().to_pylist() == [
        sorted(set(row)) for row in rows
    ]
    assert ragged.first(ragged.lengths - 2).to_arrow().to_pylist() == [
        row[:-2] for row in rows
    ]
    assert ragged.padded(1, 2, 9).to_arrow().to_pylist() == [
        [9, *row, 9, 9] for row in rows
    ]


def test_long_word_hash_depends_on_block_order():
    hashed = hash_words(encode_utf8(pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"])))
    assert len(np.unique(hashed.values)) == 2


def test_split_batches_preserves_rows_and_order():
    texts = ["a" * 4, None, "b" * 50, "", "c" * 6, "d" * 6]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch, batch[:0]], size=10)
    ]
    assert sum(chunks, []) == texts and len(chunks) == 3
