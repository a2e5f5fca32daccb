"""Read and parse raw click exports: semicolon-delimited text files, each with its own header.

Exports are represented as a DataFrame of lines `(file_name, line_no, line_text)`, so that even a single large file
is processed in parallel. Trailing carriage returns are stripped and empty lines are skipped. The first remaining line
is the header; cells map to columns by normalized header name, never by position. Quoting is not supported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicktrail.contract import CLICK_COLUMNS, SHOP_CONTRACT, Contract
from clicktrail.functions.literals import sql_literal_list
from clicktrail.functions.text import (
    parse_integer,
    normalize_header,
    percent_decode,
    strip_trailing_cr,
)
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.lookup import join_lookup, materialize_lookup
from clicktrail.sources.files import list_hidden_files, list_input_files
from clicktrail.sources.storage import (
    Location,
    escape_glob,
    estimate_size_bytes,
    materialize,
)
from clicktrail.sources.tables import SCHEMAS

SEPARATOR = ";"

_BYTE_ORDER_MARK = "\ufeff"
_COLUMN_NAMES = f"transform(header, cell -> {normalize_header('cell')})"
_LINES_PER_CHUNK = 1024
_SPREAD_FROM_BYTES = 100_000
_SPLIT_BYTES = 16 << 20
_NOT_EMPTY = r"line_text NOT IN ('', '\r')"


def read_export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read uncompressed UTF-8 export files as lines. Paths may be files or folders, which are not read recursively.

    File names must be unique. Files are read in splits, and a line's number is its position within its split plus
    the line count of the file's preceding splits. Spark's reader strips the byte order mark (BOM), so it is restored
    when the file size shows that one was present. A zero-byte file yields one empty line and a hidden file yields a
    `skipped_file_placeholders` row, so that both are rejected rather than silently ignored.
    """
    text_df = spark.read.text([escape_glob(path) for path in paths], lineSep="\n")
    lines_df = materialize(
        text_df.selectExpr(
            f"{percent_decode('_metadata.file_name')} AS file_name",
            "_metadata.file_block_start AS split_start",
            "_metadata.file_size AS file_size",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    split_stats_df = lines_df.groupBy("file_name", "split_start", "file_size").agg(
        expr("count(*) AS size"),
        expr("max(serial) AS last_serial"),
        expr("sum(octet_length(line_text) + 1) AS bytes"),
    )
    offsets_df = materialize(
        split_stats_df.selectExpr(
            "file_name",
            "split_start",
            "sum(size) OVER (PARTITION BY file_name ORDER BY split_start) - last_serial AS shift",
            "file_size > sum(bytes) OVER (PARTITION BY file_name) AS had_mark",
        )
    )
    numbered_df = join_lookup(
        lines_df, offsets_df, ["file_name", "split_start"], spread_by=["serial"]
    ).selectExpr(
        "file_name",
        "serial + shift AS line_no",
        f"if(had_mark AND serial + shift = 1, concat('{_BYTE_ORDER_MARK}', line_text), line_text) AS line_text",
    )
    input_files_df = list_input_files(text_df).selectExpr(
        f"{percent_decode("substring_index(uri, '/', -1)")} AS file_name"
    )
    empty_files_df = input_files_df.join(
        offsets_df, "file_name", "left_anti"
    ).selectExpr("file_name", "1L", "''")
    locations = [Location(spark, path) for path in paths]
    hidden_files = [
        location.name
        for location in locations
        if location.name.startswith(("_", ".")) and location.is_file()
    ]
    hidden_files += [
        name
        for location in locations
        for name in list_hidden_files(location, nested=False)
    ]
    return numbered_df.union(empty_files_df).union(
        skipped_file_placeholders(spark, hidden_files).join(
            input_files_df, "file_name", "left_anti"
        )
    )


def skipped_file_placeholders(
    spark: SparkSession, file_names: Sequence[str]
) -> DataFrame:
    """Return a placeholder row with null text for each file that exists but is not read.

    A leading `_` or `.` commonly marks an upload in progress, so such files are rejected by name.
    """
    return create_literal_df(
        spark, [(name, 1, None) for name in file_names], SCHEMAS["export_lines"]
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names using the same rules as export headers. Raises ValueError if any names collide."""
    headers_df = create_literal_df(
        df.sparkSession, [(df.columns,)], "header array<string>"
    )
    normalized_names = headers_df.selectExpr(_COLUMN_NAMES).collect()[0][0]
    if colliding_columns := [
        header
        for header, name in zip(df.columns, normalized_names)
        if normalized_names.count(name) > 1
    ]:
        raise ValueError(f"the columns {colliding_columns} stand for the same name")
    return df.toDF(*normalized_names)


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line number, header cells (empty if it has no header), data line count and size."""
    files_df = lines_df.groupBy("file_name").agg(
        expr(f"min(line_no) FILTER (WHERE {_NOT_EMPTY}) AS header_line"),
        expr(f"min_by(line_text, line_no) FILTER (WHERE {_NOT_EMPTY}) AS header"),
        expr(f"greatest(count_if({_NOT_EMPTY}) - 1, 0) AS data_lines"),
        expr("sum(octet_length(line_text) + 1) AS size_bytes"),
        expr("count(line_text) = 0 AS unread"),
    )
    return files_df.withColumn(
        "header",
        expr(f"coalesce(split({strip_trailing_cr('header')}, '{SEPARATOR}'), array())"),
    )


def _repartition_if_small(lines_df: DataFrame) -> DataFrame:
    """Repartition input that is too small to give every core a split. Tiny and large inputs are not shuffled."""
    num_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    if (
        not _SPREAD_FROM_BYTES
        <= estimate_size_bytes(lines_df)
        < num_cores * _SPLIT_BYTES
    ):
        return lines_df
    return lines_df.repartition(
        num_cores, "file_name", expr(f"line_no DIV {_LINES_PER_CHUNK}")
    )


def header_cells(lines_df: DataFrame) -> DataFrame:
    """Return one row per header cell, with its normalized column name and whether it collides with another cell."""
    cells_df = _extract_headers(lines_df).selectExpr(
        "file_name", "posexplode(header) AS (slot, source_header)"
    )
    normalized_df = cells_df.selectExpr(
        "file_name",
        "slot + 1L AS cell_no",
        "source_header",
        f"{normalize_header('source_header')} AS column_name",
    )
    return normalized_df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides",
        f"column_name IN ({sql_literal_list(CLICK_COLUMNS)}) AS in_contract",
    )


@dataclass(frozen=True)
class ExportBatch:
    """Export lines and the materialized column layout of each file."""

    lines: DataFrame
    files: DataFrame
    few_files: bool
    contract: Contract

    @classmethod
    def of(cls, lines_df: DataFrame, contract: Contract = SHOP_CONTRACT) -> ExportBatch:
        """Create a batch by parsing each file's header.

        `files` has the columns file_name, header_line, data_lines, unread, column_count, colliding_names and
        positions. `positions` holds the 1-based cell index of each click column, or 0 if the header lacks it.
        """
        headers_df = _extract_headers(lines_df).selectExpr(
            "*", f"{_COLUMN_NAMES} AS names"
        )
        duplicate_names_expr = (
            "filter(names, (name, slot) -> array_position(names, name) <= slot)"
        )
        files_df, few_files = materialize_lookup(
            headers_df.selectExpr(
                "file_name",
                "header_line",
                "data_lines",
                "unread",
                "bigint(size(names)) AS column_count",
                f"size(array_distinct({duplicate_names_expr})) AS colliding_names",
                f"transform(array({sql_literal_list(CLICK_COLUMNS)}), name -> int(array_position(names, name))) AS positions",
            )
        )
        return cls(lines_df, files_df, few_files, contract)

    def where(self, condition: str) -> ExportBatch:
        """Filter the batch to the files whose row in `files` matches a SQL condition."""
        return replace(self, files=self.files.where(condition))

    def data_lines(self) -> DataFrame:
        """Return the lines after each file's header as `text`. Files with colliding headers cannot be parsed and are skipped."""
        layouts_df = self.files.where("colliding_names = 0").select(
            "file_name", "header_line", "positions"
        )
        joined_df = join_lookup(
            self.lines.where(_NOT_EMPTY),
            layouts_df,
            ["file_name"],
            spread_by=["line_no"],
            small=self.few_files,
        )
        return joined_df.where("line_no > header_line").selectExpr(
            "file_name",
            "line_no",
            "positions",
            f"{strip_trailing_cr('line_text')} AS text",
        )

    def rows(self) -> DataFrame:
        """Parse the data lines into typed columns.

        Missing and empty cells become null. So do invalid integers, which are also flagged in `mistyped_<column>`.
        """
        lines_df = replace(self, lines=_repartition_if_small(self.lines)).data_lines()
        # A generator is evaluated once per line, whereas the optimizer would inline a projection into later filters.
        split_df = lines_df.selectExpr(
            "*", f"explode(array(split(text, '{SEPARATOR}'))) AS cells"
        )
        cells_df = split_df.selectExpr(
            "file_name",
            "line_no",
            *(
                f"get(cells, positions[{index}] - 1) AS {name}"
                for index, name in enumerate(CLICK_COLUMNS)
            ),
        )
        integer_columns = [
            rule.name for rule in self.contract.rules if rule.dtype == "bigint"
        ]
        typed_df = cells_df.selectExpr(
            "file_name",
            "line_no",
            *(f"{parse_integer(name)} AS {name}" for name in integer_columns),
            *(
                f"nullif({name}, '') AS {name}"
                for name in CLICK_COLUMNS
                if name not in integer_columns
            ),
            *(
                f"coalesce({name} != '', false) AS filled_{name}"
                for name in integer_columns
            ),
        )
        return typed_df.selectExpr(
            "file_name",
            "line_no",
            *CLICK_COLUMNS,
            *(
                f"filled_{name} AND {name} IS NULL AS mistyped_{name}"
                for name in integer_columns
            ),
        )


def parse_lines(lines_df: DataFrame, contract: Contract = SHOP_CONTRACT) -> DataFrame:
    """Parse data lines into typed click columns, keeping contract violations. `bad_cells` counts invalid integers."""
    parsed_df = ExportBatch.of(lines_df, contract).rows()
    bad_cells_expr = " + ".join(
        f"bigint({name})" for name in parsed_df.columns if name.startswith("mistyped_")
    )
    return parsed_df.selectExpr(
        "file_name", "line_no", *CLICK_COLUMNS, f"{bad_cells_expr} AS bad_cells"
    )


def export_inventory(lines_df: DataFrame) -> DataFrame:
    """Return each file's size, SHA-256, data line count and column count.

    A file's content is taken to be its lines in order, each followed by a line feed. SHA-256 is sequential, but
    everything else runs in parallel: lines are sorted and concatenated into chunks, which are then streamed through
    the hash, so no task holds a whole file in memory.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_digest_batch(hashers: dict) -> pa.RecordBatch:
            digests = [hasher.hexdigest() for hasher in hashers.values()]
            return pa.record_batch(
                [pa.array(list(hashers), pa.string()), pa.array(digests, pa.string())],
                ["file_name", "sha256"],
            )

        hashers = {}
        for batch in batches:
            for file_name, chunk in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                hashers.setdefault(file_name, hashlib.sha256()).update(
                    chunk.as_buffer()
                )
            in_progress = dict([hashers.popitem()])
            yield build_digest_batch(hashers)
            hashers = in_progress
        yield build_digest_batch(hashers)

    content_expr = r"concat(array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n'), '\n')"
    chunks_df = lines_df.groupBy(
        "file_name", expr(f"line_no DIV {_LINES_PER_CHUNK} AS chunk_no")
    ).agg(expr(f"CAST({content_expr} AS BINARY) AS content"))
    sorted_chunks_df = chunks_df.repartition("file_name").sortWithinPartitions(
        "file_name", "chunk_no"
    )
    hashes_df = sorted_chunks_df.mapInArrow(
        hash_files, "file_name string, sha256 string"
    )
    return (
        _extract_headers(lines_df)
        .join(hashes_df.hint("merge"), "file_name")
        .selectExpr(
            "file_name",
            "size_bytes",
            "sha256",
            "data_lines",
            "bigint(size(header)) AS column_count",
        )
    )
