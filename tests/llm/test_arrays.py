import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from clicktrail.llm import arrays

KEYS = st.integers(0, 2**64 - 1)


@given(st.dictionaries(KEYS, st.integers(0, 1000)), st.lists(KEYS))
def test_hash_table_lookup_matches_dict(entries, extra_keys):
    table = arrays.HashTable(
        np.array(list(entries), np.uint64), np.array(list(entries.values())), absent=-1
    )
    lookup_keys = [*entries, *extra_keys]
    assert table[np.array(lookup_keys, np.uint64)].tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


@given(st.lists(st.text("ab\0", min_size=1, max_size=30), min_size=1))
def test_byte_range_hashes_are_equal_iff_bytes_are_equal(words):
    data, offsets = arrays.to_byte_buffer(pa.array(words * 2))
    hashes = arrays.hash_byte_ranges(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words * 2, hashes)))


def test_slice_by_size_respects_limit_and_covers_all_rows():
    assert list(arrays.slice_by_size(np.array([2, 3, 1, 99, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_to_byte_buffer_respects_arrow_slice_bounds():
    data, offsets = arrays.to_byte_buffer(
        pa.array(["skipped", "é", "", "z", "skipped"])[1:4]
    )
    assert (data.tobytes(), offsets.tolist()) == ("éz".encode(), [0, 2, 2, 3])
