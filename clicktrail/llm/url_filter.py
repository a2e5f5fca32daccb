"""Rule-based URL filtering with a logistic regression fallback, using only built-in DataFrame functions."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from clicktrail.llm.frames import (
    quoted_col,
    checkpoint_table,
    text_or_empty,
    with_struct_fields,
)


class UrlRule(NamedTuple):
    """An allow or block rule for a lower-case host and its subdomains, limited to paths with the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased. The path is the remainder
    up to `?` or `#`.
    """
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _ngram_hashes(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Return the distinct character n-gram hashes of the host and path, each hashed in its own namespace.

    Each run of non-letters is replaced with a single dash, so n-grams capture word boundaries whatever the separator.
    """

    def normalize(text: Column) -> Column:
        return regexp_replace(concat(lit("-"), lower(text), lit("-")), r"\P{L}+", "-")

    def hash_ngrams(part: str, text: Column, length: int) -> Column:
        ngrams = regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"))
        return transform(ngrams, lambda ngram: F.hash(lit(part), ngram))

    parts = {"host": normalize(host), "path": normalize(path)}
    return array_distinct(
        concat(
            *(
                hash_ngrams(part, text, length)
                for part, text in parts.items()
                for length in lengths
            )
        )
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on hashed n-grams. The log-odds of blocking are the intercept plus their bucket weights."""

    weights: tuple[float, ...]
    intercept: float
    ngram_lengths: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        url_column: str = "url",
        label_column: str = "blocked",
        ngram_lengths: tuple[int, ...] = (4, 5, 6),
        n_buckets: int = 1 << 16,
        reg_param: float = 0.0003,
    ) -> UrlClassifier:
        """Fit on all rows with a non-null label. If either class is missing, the model scores every URL as 0.5."""
        ngrams = _ngram_hashes(
            *parse_host_and_path(text_or_empty(url_column)), ngram_lengths
        )
        label = quoted_col(label_column).cast("double")
        train_df = checkpoint_table(
            labelled_df.where(label.isNotNull()).select(
                ngrams.alias("ngrams"), label.alias("label")
            )
        )
        if train_df.select("label").distinct().count() < 2:
            return cls((0.0,), 0.0, ngram_lengths)
        features_df = HashingTF(
            inputCol="ngrams", outputCol="features", numFeatures=n_buckets
        ).transform(train_df)
        model = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-3
        ).fit(features_df)
        return cls(
            tuple(model.coefficients.toArray().round(6).tolist()),
            model.intercept,
            ngram_lengths,
        )

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")

        def add_weight(acc: Column, ngram: Column) -> Column:
            # Matches the bucket index that HashingTF assigns to an integer.
            return acc + get(weights, pmod(F.hash(ngram), lit(len(self.weights))))

        return 1 / (
            1
            + exp(
                -aggregate(
                    _ngram_hashes(host, path, self.ngram_lengths),
                    lit(self.intercept),
                    add_weight,
                )
            )
        )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    *,
    url_column: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_score` and `verdict` to `pages`, replacing columns with those names.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, `rule` is null and the
    URL is blocked if its score exceeds `threshold`. There is no shuffle, so hot hosts do not cause skew.

    A URL that is null or lacks `://` gets an empty host and path. Long URLs are never truncated. Rows are classified
    independently, so duplicate rows get the same verdict and empty input produces empty output.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = from_json(
        lit(json.dumps([rule._asdict() for rule in sorted_rules])),
        "array<struct<verdict string, host string, path string>>",
    )
    host, path = parse_host_and_path(text_or_empty(url_column))
    parsed_df = with_struct_fields(
        pages, struct(host.alias("host"), path.alias("path")), ["host", "path"]
    )
    host, path = col("host"), col("path")
    score = classifier.block_probability(host, path).alias("block_score")
    scored_df = with_struct_fields(parsed_df, struct(score), ["block_score"])

    def matches_url(rule: Column) -> Column:
        return concat(lit("."), host).endswith(
            concat(lit("."), rule.host)
        ) & path.startswith(rule.path)

    rule = get(F.filter(rules_array, matches_url), 0)
    verdict = coalesce(
        rule.verdict, when(col("block_score") > threshold, "block").otherwise("allow")
    )
    decision = struct(
        concat(rule.host, rule.path).alias("rule"), verdict.alias("verdict")
    )
    return with_struct_fields(scored_df, decision, ["rule", "verdict"])
