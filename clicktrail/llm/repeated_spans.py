"""Exact substring deduplication with suffix arrays: remove byte spans that occur in an earlier document.

A *window* is any `min_bytes` consecutive bytes of a text. Identical windows are adjacent in a shard's suffix array,
so they must first be shuffled to the same shard:

1. Each window selects an *anchor* (a minimizer): a shorter substring chosen only by the window's content. Adjacent
   windows usually select the same one, so there is about one anchor per ten bytes.
2. Anchors are counted across the corpus. An anchor found in only one document cannot be part of a duplicate. Every
   other anchor gets a *route*, a partition key derived from one of its occurrences, so that a duplicated passage is
   not split across shards.
3. Segments of consecutive windows are partitioned by route, and `shard_windows` flags the duplicates in each shard.
4. Routes of anchors found in many documents are salted to limit skew. The remaining windows, the first occurrence of
   each per salt, go through these steps again with whole windows as anchors.

Hashes are only used for partitioning. A collision adds work but never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, xxhash64

from clicktrail.llm import arrays
from clicktrail.llm.frames import (
    quoted_col,
    ship_package,
    checkpoint_table,
    text_or_empty,
)
from clicktrail.llm.shard_windows import MAX_DOC_ID, flag_duplicate_windows
from clicktrail.llm.spill import Workspace, dense_ranks, stable_order

# Anchor positions are stored in 16 bits, so texts are split into chunks that fit within that range.
_WINDOWS_PER_CHUNK = 1 << 15
_SLICE_BYTES = (1 << 16) - 1
_MAX_WINDOW_BYTES = 4096
_NO_WINDOW = np.uint32(0xFFFFFFFF)

_ANCHORS_PER_BLOCK = 400_000
_BLOCKS_PER_SHARD = 2
_BYTES_PER_JOIN_TASK = 16 << 20
_ROUTE_BYTES = 1024

# `variant` is a hash of the text, used to distinguish rows that share an id.
_CHUNK_SCHEMA = "doc_id bigint, variant bigint, start bigint, bytes binary"


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    memory_bytes: int = 128 << 20,
    copies_per_salt: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a window of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (the maximal spans, as byte offsets `start` and
    `end`) and `kept` (the remaining UTF-8 bytes; binary, because a removal can split a character). Windows never cross
    document boundaries and are matched against the original input. `memory_bytes` is a task's memory budget for a
    shard; anything beyond it spills to disk.

    Null text is treated as empty. Rows that share an id, including duplicate rows, are not deduplicated against each
    other, and null ids sort last. Long texts are split across tasks, other columns are ignored, and empty input
    produces empty output.
    """
    if not 8 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 8 and {_MAX_WINDOW_BYTES}")
    ship_package(docs.sparkSession)
    content = text_or_empty(text_column).cast("binary")
    texts = docs.select(
        quoted_col(id_column).alias("given_id"),
        coalesce(quoted_col(id_column).cast("bigint"), lit(MAX_DOC_ID)).alias("doc_id"),
        xxhash64(content).alias("variant"),
        content.alias("bytes"),
    )
    chunks = _split_into_chunks(texts, min_bytes)
    total_bytes = _total_bytes(chunks)
    spans = _find_repeated_spans(
        chunks, total_bytes, min_bytes, memory_bytes, copies_per_salt
    )
    n_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _BYTES_PER_JOIN_TASK),
    )
    texts, spans = (
        df.repartition(n_partitions, "doc_id", "variant") for df in (texts, spans)
    )
    # Bind the text once as `whole`; referencing the column directly would copy it for every span.
    kept_parts_sql = """transform(array(bytes), whole -> zip_with(
        concat(array(0L), removed.end), concat(removed.start, array(length(whole))),
        (first, last) -> string(substring(whole, first + 1, last - first))))[0]"""
    return texts.join(_merge(spans), ["doc_id", "variant"], "left").selectExpr(
        "given_id AS doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "coalesce(removed, array()) AS removed",
        f"if(removed IS NULL, bytes, binary(concat_ws('', {kept_parts_sql}))) AS kept",
    )


def _split_into_chunks(texts: DataFrame, window_size: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window falls in exactly one chunk."""
    starts_sql = f"explode(sequence(0L, length(bytes) - {window_size}, {_WINDOWS_PER_CHUNK})) AS start"
    chunk_sql = (
        f"substring(bytes, start + 1, {_WINDOWS_PER_CHUNK + window_size - 1}) AS bytes"
    )
    eligible_texts = texts.where(f"length(bytes) >= {window_size}")
    return eligible_texts.selectExpr("*", starts_sql).selectExpr(
        "doc_id", "variant", "start", chunk_sql
    )


def _total_bytes(chunks: DataFrame) -> int:
    return chunks.selectExpr("sum(length(bytes))").first()[0] or 0


def _find_repeated_spans(
    chunks: DataFrame,
    total_bytes: int,
    window_size: int,
    memory_bytes: int,
    copies_per_salt: int,
) -> DataFrame:
    """Return possibly overlapping spans that cover all duplicate windows. `total_bytes` is the size of `chunks`."""
    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    span_dfs = [
        chunks.selectExpr("doc_id", "variant", "start", "start AS end").limit(0)
    ]
    anchor_size = max(8, window_size // 12 * 8)
    while total_bytes:
        n_blocks = math.ceil(
            2 * total_bytes / (window_size - anchor_size + 2) / _ANCHORS_PER_BLOCK
        )
        n_shards = max(parallelism, math.ceil(n_blocks / _BLOCKS_PER_SHARD))
        search = _RepeatSearch(
            window_size,
            anchor_size,
            max(parallelism, n_blocks),
            n_shards,
            copies_per_salt,
            memory_bytes,
        )
        results = checkpoint_table(search.run(chunks))
        span_dfs.append(results.where("bytes IS NULL").drop("bytes"))
        chunks = results.where("bytes IS NOT NULL").drop("end")
        total_bytes = _total_bytes(chunks)
        anchor_size = window_size
        copies_per_salt = 4 * copies_per_salt
    return reduce(DataFrame.unionByName, span_dfs)


def _merge(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted array per text."""
    window_spec = Window.partitionBy("doc_id", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn("opens", col("start") > prev_max_end)
    with_run_ids = with_run_starts.withColumn(
        "run", count_if("opens").over(window_spec)
    )
    runs = with_run_ids.groupBy("doc_id", "variant", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy("doc_id", "variant").agg(
        expr("sort_array(collect_list(struct(start, end))) AS removed")
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor.

    `piece` is the chunk index. `first` and `stop` are offsets into the concatenated bytes of all chunks.
    """

    keys: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    stop: np.ndarray


@dataclass(frozen=True)
class _RepeatSearch:
    """One deduplication pass. Chunks are hashed into `blocks` groups, and their anchors into as many buckets."""

    window: int
    anchor: int
    blocks: int
    shards: int
    copies_per_salt: int
    memory_bytes: int

    def run(self, chunks: DataFrame) -> DataFrame:
        """Return duplicate spans (null `bytes`) and chunks that need another pass (non-null `bytes`)."""
        # Assign groups to partitions round-robin. They are few and large, so hash partitioning would cause skew.
        block_id = expr(f"int(pmod(xxhash64(doc_id, variant, start), {self.blocks}))")
        blocks = chunks.withColumn("block", block_id).repartitionById(
            self.shards, "block"
        )
        message_schema = (
            "block int, bucket int, anchors binary, routes binary, counts binary"
        )
        anchor_counts = blocks.groupBy("block").applyInArrow(
            lambda block: self.count_anchors(block), message_schema
        )
        buckets = anchor_counts.repartitionById(self.shards, "bucket").groupBy("bucket")
        shared_anchors = buckets.applyInArrow(
            lambda bucket: self.choose_routes(bucket), message_schema
        )
        segments = (
            blocks.groupBy("block")
            .cogroup(
                shared_anchors.repartitionById(self.shards, "block").groupBy("block")
            )
            .applyInArrow(
                lambda block, routes: self.route(block, routes),
                f"{_CHUNK_SCHEMA}, shard int, salted boolean",
            )
        )
        shards = segments.repartitionById(self.shards, "shard").groupBy("shard")

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return self.search(batches)

        return shards.applyInArrow(search_shard, f"{_CHUNK_SCHEMA}, end bigint")

    def count_anchors(self, chunks: pa.Table) -> pa.Table:
        """Return a block's distinct anchors by bucket, each with a candidate route and a document count."""
        data, offsets = arrays.unpacked(chunks["bytes"], np.uint8)
        keys, chunk_idx, starts, _ = self._anchor_windows(data, offsets)
        doc_ids = chunks["doc_id"].to_numpy()
        region_idx = (
            starts + (chunks["start"].to_numpy() - offsets[:-1])[chunk_idx]
        ) // _ROUTE_BYTES
        routes = arrays.splitmix64(
            arrays.splitmix64(doc_ids.view(np.uint64))[chunk_idx]
            + region_idx.view(np.uint64)
        ).astype(np.uint32)

        order = stable_order(keys.view(np.int64))
        keys = keys[order]
        group_starts = arrays.find_group_offsets(keys)[:-1]
        # A document may be counted twice, but the count is 1 if and only if all occurrences are in one document.
        counts = np.add.reduceat(
            arrays.changes(keys, doc_ids[chunk_idx[order]]),
            group_starts,
            dtype=np.uint32,
        )
        routes = np.minimum.reduceat(routes[order], group_starts)
        keys = keys[group_starts]
        block_ids = np.full(len(keys), chunks["block"][0].as_py())
        return _pack_messages(
            block_ids, (keys >> 32).view(np.int64), keys, routes, counts
        )

    def choose_routes(self, messages: pa.Table) -> pa.Table:
        """Return, by block, the anchors found in multiple documents, each with its route and number of salts."""
        anchors, offsets = arrays.unpacked(messages["anchors"], np.uint32)
        routes, counts = (
            arrays.unpacked(messages[name], np.uint32)[0]
            for name in ("routes", "counts")
        )
        anchor_ids = dense_ranks(anchors)
        min_routes = np.full(anchor_ids.max() + 1, np.iinfo(np.uint32).max, np.uint32)
        np.minimum.at(min_routes, anchor_ids, routes)
        doc_counts = np.bincount(anchor_ids, counts)[anchor_ids]

        shared_idx = np.flatnonzero(doc_counts > 1)
        # Round up to a power of two so that anchors with similar counts are salted alike and a passage is not split.
        n_salts = 2 ** np.ceil(
            np.log2(doc_counts[shared_idx] / self.copies_per_salt)
        ).clip(0, 31)
        block_ids = messages["block"].to_numpy()[arrays.rows_of(offsets)[shared_idx]]
        bucket_ids = np.full(len(shared_idx), messages["bucket"][0].as_py())
        return _pack_messages(
            block_ids,
            bucket_ids,
            anchors[shared_idx],
            min_routes[anchor_ids[shared_idx]],
            n_salts,
        )

    def route(self, chunks: pa.Table, messages: pa.Table) -> pa.Table:
        """Extract a block's segments of windows with shared anchors and assign each to a shard."""
        anchors, message_offsets = arrays.unpacked(messages["anchors"], np.uint32)
        routes, n_salts = (
            arrays.unpacked(messages[name], np.uint32)[0]
            for name in ("routes", "counts")
        )
        bucket_ids = np.repeat(
            messages["bucket"].to_numpy().astype(np.uint64), np.diff(message_offsets)
        )
        anchor_lookup = arrays.HashTable(
            bucket_ids << 32 | anchors, np.arange(len(anchors)), absent=-1
        )

        data, offsets = arrays.unpacked(chunks["bytes"], np.uint8)
        anchor_runs = self._anchor_windows(data, offsets)
        anchor_idx = anchor_lookup[anchor_runs.keys]
        _, chunk_idx, starts, stops = (field[anchor_idx >= 0] for field in anchor_runs)
        routes, n_salts = (
            field[anchor_idx[anchor_idx >= 0]].astype(np.uint64)
            for field in (routes, n_salts)
        )
        salts = (
            arrays.splitmix64(chunks["doc_id"].to_numpy().view(np.uint64))[chunk_idx]
            % n_salts
        )
        shard_ids = (arrays.splitmix64(routes << 32 | salts) % self.shards).astype(
            np.int32
        )

        is_start = arrays.changes(shard_ids, n_salts > 1)
        is_start[1:] |= starts[1:] != stops[:-1]
        is_end = np.roll(is_start, -1)
        segments = self._cut(
            chunks,
            chunk_idx[is_start],
            starts[is_start] - offsets[chunk_idx[is_start]],
            stops[is_end] - starts[is_start],
        )
        return pa.table(
            {**segments, "shard": shard_ids[is_start], "salted": n_salts[is_start] > 1}
        )

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield runs of windows found in an earlier document of the shard, plus unresolved runs of salted routes."""
        for segments, repeated, novel in flag_duplicate_windows(
            batches, self.window, Workspace(self.memory_bytes)
        ):
            sizes = pc.binary_length(segments["bytes"]).to_numpy()
            offsets = arrays.sizes_to_offsets(sizes)
            unresolved = novel & np.repeat(segments["salted"].to_numpy(), sizes)
            for mask, with_bytes in ((repeated, False), (unresolved, True)):
                starts, stops = arrays.runs(mask, offsets)
                row_idx = np.searchsorted(offsets, starts, "right") - 1
                columns = self._cut(
                    segments,
                    row_idx,
                    starts - offsets[row_idx],
                    stops - starts,
                    with_bytes,
                )
                yield from pa.table(
                    {
                        **columns,
                        "end": columns["start"] + stops - starts + self.window - 1,
                    }
                ).to_batches()

    def _cut(
        self,
        chunks: pa.Table,
        row_idx: np.ndarray,
        n_skipped: np.ndarray,
        n_windows: np.ndarray,
        with_bytes: bool = True,
    ) -> dict[str, np.ndarray | pa.Array]:
        """Slice each chunk in `row_idx` to the `n_windows` windows after the first `n_skipped`, returning columns."""
        columns = {
            name: chunks[name].to_numpy()[row_idx]
            for name in ("doc_id", "variant", "start")
        }
        columns["start"] += n_skipped
        if not with_bytes:
            return {**columns, "bytes": pa.nulls(len(row_idx), pa.binary())}
        data, offsets = arrays.unpacked(chunks["bytes"], np.uint8)
        byte_ranges = zip(
            (offsets[row_idx] + n_skipped).tolist(),
            (n_windows + self.window - 1).tolist(),
        )
        return {
            **columns,
            "bytes": pa.array(
                [data[start : start + size].tobytes() for start, size in byte_ranges],
                pa.binary(),
            ),
        }

    def _anchor_windows(self, data: np.ndarray, offsets: np.ndarray) -> _AnchorRuns:
        """Group all windows into runs by anchor. Each key is the anchor's bucket followed by 32 more hash bits."""
        batch_runs = []
        for rows in arrays.slice_by_size(np.diff(offsets), _SLICE_BYTES):
            base = offsets[rows.start]
            ends = offsets[rows.start + 1 : rows.stop + 1]
            hashes, starts, stops = _winnow(
                data[base : ends[-1]], ends - base, self.window, self.anchor
            )
            keys = ((hashes >> 32) * self.blocks >> 32) << 32 | hashes & 0xFFFFFFFF
            batch_runs.append(
                (
                    keys,
                    rows.start + np.searchsorted(ends - base, starts, "right"),
                    base + starts,
                    base + stops,
                )
            )
        return _AnchorRuns(*map(np.concatenate, zip(*batch_runs)))


def _pack_messages(
    block_ids: np.ndarray, bucket_ids: np.ndarray, *fields: np.ndarray
) -> pa.Table:
    """Pack 32-bit anchors, routes and counts into one row per consecutive (block, bucket) group."""
    offsets = arrays.find_group_offsets(block_ids, bucket_ids)
    packed = [
        arrays.to_binary_array(field.astype(np.uint32), offsets) for field in fields
    ]
    names = ["block", "bucket", "anchors", "routes", "counts"]
    return pa.table(
        [
            *(ids[offsets[:-1]].astype(np.int32) for ids in (block_ids, bucket_ids)),
            *packed,
        ],
        names,
    )


def _winnow(
    data: np.ndarray, ends: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return runs of windows as (anchor hashes, starts, stops), for chunks that end at the offsets in `ends`.

    A window's anchor is the leftmost substring of `anchor_size` bytes whose first four bytes have the lowest hash.
    """
    minimizers = arrays.sliding_integer_view(data, np.uint32) * np.uint32(0x9E3779B1)
    minimizers &= np.uint32(0xFFFF0000)
    minimizers |= np.arange(len(data), dtype=np.uint32)
    n_covered = 1
    n_candidates = window_size - anchor_size + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    minimizers[ends[:, None] - np.arange(1, window_size)] = _NO_WINDOW

    bounds = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    is_valid = minimizers[bounds[:-1]] != _NO_WINDOW
    starts = bounds[:-1][is_valid]
    stops = bounds[1:][is_valid]
    anchor_pos = (minimizers[starts] & 0xFFFF).astype(np.int64)
    uint64_view = arrays.sliding_integer_view(data)
    hashes = np.uint64(0)
    for offset in (*range(0, anchor_size - 8, 8), anchor_size - 8):
        hashes = arrays.splitmix64(hashes ^ uint64_view[anchor_pos + offset])
    # Merge adjacent runs with equal hashes: in periodic text, each window picks the same string at a new position.
    is_start = arrays.changes(hashes)
    is_start[1:] |= starts[1:] != stops[:-1]
    return hashes[is_start], starts[is_start], stops[np.roll(is_start, -1)]
