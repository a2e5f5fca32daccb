from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from clicktrail.sources.tables import table_path


@pytest.fixture(scope="session")
def corpus_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus_tables) -> dict[int, str]:
    documents = pq.read_table(table_path(corpus_tables, "documents")).to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(scope="session")
def stated(corpus_tables) -> Callable[[str], tuple[list[str], list[tuple]]]:
    """Provide a function that runs DuckDB SQL on the corpus tables and returns the column names and sorted rows."""

    def run_sql(sql: str) -> tuple[list[str], list[tuple]]:
        with duckdb.connect() as connection:
            for name in ("documents", "benchmark"):
                connection.read_parquet(table_path(corpus_tables, name)).create_view(
                    name
                )
            result = connection.sql(sql)
            return result.columns, sorted(result.fetchall())

    return run_sql
