"""Corpus pipeline: language identification, exact and near deduplication, benchmark decontamination and tokenization.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory of the input tables. Every stage
but the last filters rows and preserves the input schema. All stages return empty output for empty input, and texts
are never truncated.

Run as `spark-submit corpus_pipeline.py TABLES OUTPUT --run-id ID`, the job saves each stage's output and is resumable.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicktrail.llm.byte_pairs import BytePairCodec
from clicktrail.llm.decontamination import drop_contaminated, find_leaks
from clicktrail.llm.exact_copies import drop_exact_duplicates
from clicktrail.llm.frames import checkpoint_table
from clicktrail.llm.language import LanguageModel
from clicktrail.llm.near_copies import SimilarityConfig, drop_near_duplicates
from clicktrail.llm.queries import read_corpus_table, resolve_tokenizer_path
from clicktrail.llm.staged_runs import run_pipeline
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.plans.runs import Run
from clicktrail.session import build_session
from clicktrail.sources.storage import Location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled documents and keep those identified with a probability above 0.5.

    Texts that are null or contain no letters are dropped. A null `lang` only excludes the row from training; if no
    row is labelled, all remaining texts are kept. Duplicate rows are kept or dropped together.
    """
    return LanguageModel.fit(docs).keep_identified(docs, min_score=0.5)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and treating null as empty. Keep one row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster. Rows with no words or a null id are kept.

    Because this stage deletes data, it uses five-word shingles, which match fewer edited texts than shorter ones do.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts never match and are kept. Rows that share an id (including null) are dropped together, as
    are duplicate rows.
    """
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trip`, which flags whether the ids decode to the text.

    Null text is treated as empty, and duplicate rows get the same token ids. The new columns overwrite existing
    columns of the same name; all other columns are preserved.
    """
    codec = BytePairCodec.from_rank_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    decoded_column = "decoded".ljust(max(map(len, docs.columns)) + 1, "_")
    derived_columns = {
        "n_tokens": expr("bigint(size(token_ids))"),
        "round_trip": expr(f"{decoded_column} = binary(coalesce(text, ''))"),
    }
    return (
        codec.round_trip(docs, decoded_column=decoded_column)
        .withColumns(derived_columns)
        .drop("text", decoded_column)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing to Parquet after each one."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write to OUTPUT/ID and print each stage's row count. Reuse an id to resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the runs")
    parser.add_argument("--run-id", required=True, help="name of this run")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    pipeline_run = Run(Location(spark, args.output), args.run_id)
    fingerprints = {
        name: TableFingerprint.of(read_corpus_table(spark, args.tables, name))
        for name in ("documents", "benchmark")
    }
    run_pipeline(
        pipeline_run,
        STAGES,
        read_corpus_table(spark, args.tables),
        args.tables,
        fingerprints,
    )
    print(f"documents\t{fingerprints['documents'].row_count}")
    for name, stage in pipeline_run.stages.items():
        print(f"{name}\t{stage['row_count']}")


if __name__ == "__main__":
    main()
