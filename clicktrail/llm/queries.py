"""Text processing queries over a directory of Parquet tables: `documents`, `pages` and `benchmark`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicktrail.llm.byte_pairs import BytePairCodec
from clicktrail.llm.decontamination import contamination_report, find_leaks
from clicktrail.llm.exact_copies import find_exact_duplicates
from clicktrail.llm.fill_in_middle import FimConfig, apply_fim, invert_fim
from clicktrail.llm.language import LanguageModel
from clicktrail.llm.lexical_search import Bm25, LexicalIndex
from clicktrail.llm.licences import scan_licences
from clicktrail.llm.near_copies import SimilarityConfig, find_near_duplicates
from clicktrail.llm.personal_data import PATTERN_KINDS, PersonalDataTagger
from clicktrail.llm.personal_data_examples import generate_pii_examples
from clicktrail.llm.repeated_spans import remove_repeated_spans
from clicktrail.llm.simhash import SimHashConfig, simhash_groups
from clicktrail.llm.token_counts import count_tokens
from clicktrail.llm.url_examples import generate_url_examples
from clicktrail.llm.url_filter import UrlClassifier, UrlRule, classify_urls
from clicktrail.sources.tables import table_path

TOKEN_LIMIT = 512

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes that occur in an earlier document, returning counts and a hash of the remainder."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation and flag the one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a hash of the pattern matches, and all spans as a string."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    tagger = PersonalDataTagger.fit(generate_pii_examples(spark))
    return tagger.find(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans_sql('pattern_spans')}, 256) AS base_sha256",
        f"{format_spans_sql('concat(pattern_spans, tagged_spans)')} AS spans",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the classifier."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        UrlClassifier.fit(generate_url_examples(spark)),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed a 512-token context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the strongest evidence of contamination."""
    docs = read_corpus_table(spark, data_dir)
    return contamination_report(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document, returning hashes of the token ids and the decoded text."""
    codec = BytePairCodec.from_rank_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    return codec.round_trip(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose four-word shingle sets are at least 80% similar."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir),
        SimilarityConfig(shingle_words=4, percent=80),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, the most restrictive category and the matching sentences."""
    return scan_licences(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "array_join(licences, ',') AS licences",
        "licence_category",
        "array_join(licence_sentences, ',') AS licence_sentences",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of their three-word shingles, linking pairs within Hamming distance 2."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir),
        SimHashConfig(shingle_words=3, max_distance=2, seed=42),
    )
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and invert the fill-in-the-middle transform, returning the split lengths and hashes of both texts."""
    config = FimConfig(unit="code_point", percent=90, suffix_first_percent=20, seed=1)
    return invert_fim(
        apply_fim(read_corpus_table(spark, data_dir), config), config
    ).selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(fim_text, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25 with k1 = 0.8 and b = 0.9."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    index = LexicalIndex.build(
        read_corpus_table(spark, data_dir),
        benchmark,
        scoring=Bm25(k1_tenths=8, b_percent=90),
    )
    return index.search(benchmark, depth=10)
