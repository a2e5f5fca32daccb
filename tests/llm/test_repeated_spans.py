import hashlib
import os.path
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm.induced_sorting import build_suffix_array
from clicktrail.llm.queries import suffix_array_dedup
from clicktrail.llm.repeated_spans import remove_repeated_spans
from clicktrail.llm.shard_windows import flag_duplicate_windows
from clicktrail.llm.spill import GrowingArray, SpillingQueue, Workspace, stable_order
from clicktrail.session import using_defaults
from tests.comparison import sort_rows, rows_of
from tests.llm import brute_force
from tests.llm.texts import documents, make_prose, with_conflicting_columns

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abcab", b"a" * 40]),
    max_size=120,
)


def collect_results(df):
    rows = df.toArrow().to_pylist()
    return sort_rows(
        (row["doc_id"], [tuple(span.values()) for span in row["removed"]], row["kept"])
        for row in rows
    )


def assert_equals_brute_force(spark, texts, width=50, **options):
    expected = [
        (doc_id, *result)
        for doc_id, result in brute_force.without_repeats(texts, width).items()
    ]
    assert (
        collect_results(
            remove_repeated_spans(documents(spark, texts), width, **options)
        )
        == expected
    )


@settings(deadline=None, max_examples=150)
@given(
    st.one_of(st.binary(), REPETITIVE_CHUNKS.map(b"".join)),
    st.sampled_from([1, 7, 50]),
    st.sampled_from([64, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(data, max_lcp, memory_bytes):
    positions, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), max_lcp, Workspace(memory_bytes)
    )
    suffixes = sorted(data[start:] for start in range(len(data)))
    assert [data[start:] for start in positions] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)[:max_lcp])
        for pair in zip([b"", *suffixes], suffixes)
    ]


def test_suffix_sort_spills_to_disk_when_shard_exceeds_memory_budget():
    data = np.frombuffer(
        (make_prose(1, 120_000) + make_prose(1, 60_000)).encode(), np.uint8
    )
    in_memory = build_suffix_array(data, 50, Workspace(1 << 30))
    workspace = Workspace(len(data) // 2)
    tracemalloc.start()
    spilled = build_suffix_array(data, 50, workspace)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(map(np.array_equal, spilled, in_memory))
    assert (
        workspace.spilled_bytes > 10 * len(data)
        and peak_bytes < in_memory.positions.nbytes
    )


def process_shard_with_peak_memory(texts, memory_bytes):
    """Return the duplicate window count per document and the peak memory held between output batches."""
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    duplicate_counts = {}
    batches = (
        pa.record_batch({"doc_id": [doc_id], "bytes": [text]})
        for doc_id, text in enumerate(texts)
    )
    tracemalloc.start()
    for segments, is_duplicate, _ in flag_duplicate_windows(
        batches, 50, Workspace(memory_bytes)
    ):
        peak_bytes = max(
            peak_bytes,
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes,
        )
        doc_ids = np.repeat(
            segments["doc_id"], [len(text) for text in segments["bytes"].to_pylist()]
        )
        duplicate_counts.update(
            zip(*(array.tolist() for array in np.unique_counts(doc_ids[is_duplicate])))
        )
    tracemalloc.stop()
    return duplicate_counts, peak_bytes


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.text("ab", min_size=3, max_size=30)),
        min_size=1,
        max_size=8,
    )
)
def test_flags_duplicate_window_groups_spanning_multiple_chunks(rows):
    batch = pa.record_batch(
        {
            "doc_id": [doc_id for doc_id, _ in rows],
            "bytes": [text.encode() for _, text in rows],
        }
    )
    is_duplicate = np.concatenate(
        [
            result.repeated
            for result in flag_duplicate_windows([batch], 3, Workspace(8_192))
        ]
    )
    assert is_duplicate.tolist() == [
        start + 3 <= len(text)
        and any(
            text[start : start + 3] in other_text
            for other_id, other_text in rows
            if other_id < doc_id
        )
        for doc_id, text in rows
        for start in range(len(text))
    ]


def test_shard_is_streamed_within_memory_budget():
    texts = [make_prose(seed, 300).encode() for seed in range(400)]
    texts += [b"#" + text[100:160] + b"#" for text in texts[::40]]
    memory_budget = sum(map(len, texts)) // 2
    # Warm up first so that module imports and NumPy's caches don't count towards the shard's memory usage.
    process_shard_with_peak_memory(texts[:30], memory_budget)
    duplicate_counts, peak_bytes = process_shard_with_peak_memory(texts, memory_budget)
    assert duplicate_counts == dict.fromkeys(range(400, 410), 11)
    assert peak_bytes < memory_budget


@pytest.mark.parametrize("memory_bytes", [8, 400, 1 << 20])
def test_growing_array_has_same_contents_in_memory_and_on_disk(memory_bytes):
    array = GrowingArray(np.int64, Workspace(memory_bytes))
    for chunk in np.split(np.arange(20), [0, 3, 3, 11]):
        array.extend(chunk)
    assert array.finished().tolist() == list(range(20))


@pytest.mark.parametrize(
    "span", [1, 255, 256, 65_535, 65_536, 1 << 53, 1 << 55, 1 << 62]
)
def test_sort_is_stable_for_any_key_range(span):
    keys = np.random.default_rng(0).choice([0, 1, span // 2, span], 500) - span // 3
    assert stable_order(keys).tolist() == sorted(range(len(keys)), key=keys.__getitem__)


def test_spilling_queue_preserves_insertion_order_for_equal_keys():
    workspace = Workspace(memory_bytes=200)
    queue = SpillingQueue(
        np.array([0, 5, 6, 10]), batch=8, width=2, dtype=np.int32, workspace=workspace
    )
    for i in range(4):
        queue.push(np.array([1, 3, 5, 5, 5, 9]), 10 * i + np.arange(6))
    popped = [pair for fields, _ in queue.drain() for pair in zip(*fields.tolist())]
    assert len(popped) == 24 and popped == sorted(popped) and workspace.spilled_bytes


def test_query_matches_brute_force(spark, corpus_tables, corpus_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(removed_spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (removed_spans, deduped_bytes) in brute_force.without_repeats(
            corpus_texts, 50
        ).items()
        for size in [len(corpus_texts[doc_id].encode())]
    ]
    assert rows_of(suffix_array_dedup(spark, corpus_tables)) == expected


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage = make_prose(1, 40)
    long_text = make_prose(2, 20_000)
    texts = {
        -5: passage[:30],
        -4: passage[30:60],
        1: passage + passage,
        2: f"#{passage[:49]}#{passage[100:150]}#{passage[10:70]}{passage[120:180]}",
        3: "é" * 25 + "a" * 5_000,
        4: "©" + "é" * 24 + "a" * 70_000 + "ab" * 90,
        5: long_text,
        6: "#" + long_text[32_740:32_800] + "#" + long_text[50_000:],
        7: None,
        8: "",
        9: "ba" * 25,
    }
    assert_equals_brute_force(spark, texts)


@pytest.mark.parametrize("width", [8, 50])
def test_salted_partitioning_finds_all_duplicates(spark, as_if_large, width):
    rng = random.Random(3)
    shared_passage = make_prose(3, 12)
    endings = [make_prose(seed, 9) for seed in range(10, 40)]
    texts = {
        doc_id: f"{rng.choice(endings)[-9:]} {shared_passage} {rng.choice(endings)}"
        for doc_id in range(90)
    }
    assert_equals_brute_force(
        spark, texts, width, copies_per_salt=2, memory_bytes=1 << 16
    )


def test_finds_duplicates_across_arrow_batches(spark):
    passages = [make_prose(seed, 60) for seed in range(5)]
    texts = {
        doc_id: f"{make_prose(100 + doc_id, 5)} {passages[doc_id % 5]}"
        for doc_id in range(40)
    }
    with using_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_equals_brute_force(spark, texts, memory_bytes=4096)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    first, second = "x" * 25 + "y" * 25, "z" * 50
    docs = documents(
        spark, [(None, first), (1, first), (1, first), (2, first), (2, second)]
    )
    assert collect_results(
        remove_repeated_spans(
            with_conflicting_columns(
                docs, "bytes", "start", "removed", "kept", "variant"
            )
        )
    ) == [
        (None, [(0, 50)], b""),
        (1, [], first.encode()),
        (1, [], first.encode()),
        (2, [], second.encode()),
        (2, [(0, 50)], b""),
    ]


@pytest.mark.parametrize(
    "texts",
    [
        {},
        {1: None, 2: "short", 3: "short"},
        {1: make_prose(1, 99), 2: make_prose(2, 99)},
    ],
)
def test_handles_input_without_repeated_spans(spark, texts):
    assert_equals_brute_force(spark, texts)
