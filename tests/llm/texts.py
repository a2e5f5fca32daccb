"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicktrail.operators.counting import create_literal_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()

# Edge cases for text splitting, token merging and token counting.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "   leading and trailing   ",
    "it's  they'll\tWE'RE 'tis ''s",
    "line\r\nbreaks\n\n\n \x0b\x0c\x1c\x85\xa0\u2028\u3000end",
    "naïve Straße ΟΔΟΣ İstanbul e\u0301 ﬁ",
    "漢字とかな、한국어。العربية",
    "🙂👩‍👩‍👧 𝔘 \x00 \ufeff\ufffd",
    "a<|endoftext|>b <|endoftext|> <|endoftext",
    "3.14159 1,000,000 ½ ٣٤",
    "=" * 333,
)


def words(seed: int, count: int, syllables: Iterable[str] = SYLLABLES) -> list[str]:
    rng, syllables = random.Random(seed), list(syllables)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed: int, count: int, syllables: Iterable[str] = SYLLABLES) -> str:
    return " ".join(words(seed, count, syllables))


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the words of `text` at `positions` with placeholders starting with `prefix`."""
    position_set = set(positions)
    return " ".join(
        f"{prefix}x{i}" if i in position_set else word
        for i, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named dummy columns to `docs`, plus a few whose names are collision-prone or need escaping."""
    return docs.select(
        "*",
        *(
            lit("other").alias(name)
            for name in (*names, "row", "id", "a.b", "tick`mark")
        ),
    )


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
    )
