"""The helpers that run inside tasks, against their definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm import brute_force
from tillbook.llm.arrays import (
    balanced_slices,
    deduplicate_rows,
    stable_argsort,
    string_change_mask,
)
from tillbook.llm.cells import serialize_cell, deserialize_cell
from tillbook.llm.word_blocks import WordBlock, _hash_words

no_deadline = settings(deadline=None)

_COLUMN_STRATEGY = arrays(
    st.sampled_from(["u1", "u4", "i8", "u8", "f4", "f8"]),
    st.sampled_from([0, 1, 9, 600]),
)
_KEYS_STRATEGY = st.sampled_from([3, 2**16, 2**40, 2**63 - 1]).flatmap(
    lambda top: st.lists(st.integers(0, top))
)


@no_deadline
@given(st.lists(_COLUMN_STRATEGY, min_size=1, max_size=4))
def test_packed_columns_come_back_bit_for_bit(columns):
    restored = deserialize_cell(serialize_cell(columns))
    assert [(own.dtype, own.tobytes()) for own in restored] == [
        (own.dtype, own.tobytes()) for own in columns
    ]


@no_deadline
@given(st.lists(st.binary(max_size=700)))
def test_packed_strings_come_back_between_numbers(strings):
    before, restored, after = deserialize_cell(
        serialize_cell([np.arange(3), pa.array([b"cut off", *strings])[1:], np.ones(2)])
    )
    assert (before.tolist(), restored.to_pylist(), after.tolist()) == (
        [0, 1, 2],
        strings,
        [1, 1],
    )


@no_deadline
@given(_KEYS_STRATEGY)
def test_keys_of_any_width_are_sorted_stably(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@no_deadline
@given(st.lists(st.tuples(st.sampled_from([0, 1, 2**20, 2**40]), st.integers(0, 3))))
def test_merged_rows_stand_for_all_rows(rows):
    merged, places = deduplicate_rows(*np.array(rows, np.int64).reshape(-1, 2).T.copy())
    assert (
        list(zip(*(column[places].tolist() for column in merged), strict=True)) == rows
    )
    assert len(merged[0]) == len(set(rows))


@no_deadline
@given(st.lists(st.integers(0, 50)), st.integers(1, 100))
def test_slices_cover_every_item_once(sizes, limit):
    slices = list(balanced_slices(np.array(sizes, np.int64), limit))
    assert [size for part in slices for size in sizes[part]] == sizes
    assert all(sum(sizes[part][:-1]) <= limit for part in slices)


@no_deadline
@given(
    st.lists(
        st.lists(
            st.sampled_from([" ", "\n", "\v", "\xa0", "\0", "a", "A", "É", "eightfol"])
        ),
        min_size=1,
    )
)
def test_words_share_a_code_exactly_if_they_are_equal(pieces):
    texts = ["".join(own) for own in pieces]
    keys = list(range(len(pieces)))
    (cell,) = _hash_words(
        pa.record_batch({"id_key": keys, "text_key": keys, "text": texts})
    )
    block = WordBlock(*deserialize_cell(cell["data"][0]))
    words = [brute_force.lowercase_words(text) for text in texts]
    seen = {}
    assert block.lengths.tolist() == [len(own) for own in words]
    assert block.codes.tolist() == [
        seen.setdefault(word, len(seen)) for own in words for word in own
    ]


@no_deadline
@given(st.sampled_from([2, 25, 64, 200]), st.lists(st.integers(0, 3)))
def test_strings_that_differ_in_any_byte_start_a_run(width, kinds):
    strings = [
        (b"", b"a", b"\0a", b"a".rjust(width, b"\0"))[kind].ljust(width, b"\0")
        for kind in kinds
    ]
    expected = [
        own != before for before, own in zip([None, *strings], strings, strict=False)
    ]
    assert string_change_mask(np.array(strings, f"S{width}")).tolist() == expected
