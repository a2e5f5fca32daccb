"""Sentence-based licence detection using only built-in DataFrame functions.

Each text is split into sentences, which are normalised and looked up in a catalogue. The resulting sequence of
sentence IDs, with `?` for unknown sentences, is matched against ordered rules.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    try_element_at,
    when,
)

from clicktrail.llm.frames import text_or_empty, with_struct_fields
from clicktrail.llm.licence_catalogue import CATEGORIES, RULES, SENTENCES, LicenceRule

# Punctuation before whitespace (except in "v. 2.0" and licence tags), the comma in GNU headers, or a blank line.
SENTENCE_END_PATTERN = (
    r"[.!?;:](?<!\bv\.)(?<!identifier:)(?<!licen[cs]e:)(?<!licen[cs]e\":)(?=\s|$)"
    r"|,(?=[\s#*/]++either[\s#*/]++version)|\n[ \t\r#*/]*+\n"
)

NOTICE_PREFIX = "under"

# Negations, conditionals and past-tense words, which indicate that a sentence does not state the current licence.
_NEGATION_OR_HEDGE_PATTERN = r"(?:not?|nor|never|t|if|whether|cannot|would|should|must|was|were|formerly|previously|originally)\b"
_GRANT_VERB_PATTERN = r"(?:licen[cs]ed|released|distributed|published|available|provided|offered|shared|covered|modify it)"
_SUBJECT_TO_PATTERN = "subject to|governed by"
_TERMS_OF_PATTERN = r"(?: the terms(?: and conditions)? of)?(?: either(?: of)?)?"

# Regex replacements applied in order to a lower-cased sentence, so that equivalent wordings map to the same key.
# Every notice is normalised to `NOTICE_PREFIX` followed by the licence name.
NORMALIZATION_RULES = (
    (
        r"^[^\p{L}\p{N}]*+(?:spdx-)?licen[cs]e(?:-identifier)?[\"_]*+ ?[:=][ (]*+",
        "licensed under ",
    ),
    (
        r"(?<!\bor |\band )\((?![^()]{0,80}(?:under|reserved))[^()]{0,80}\)|\(at[\s#*/]++your[\s#*/]++option\)",
        " ",
    ),
    (r"[^\p{L}\p{N}]+", " "),
    (
        rf"^ ?(?:(?!{_NEGATION_OR_HEDGE_PATTERN})\S++ ){{0,24}}?(?:{_GRANT_VERB_PATTERN} (?:\S++ ){{0,3}}?under|{_SUBJECT_TO_PATTERN}){_TERMS_OF_PATTERN}",
        NOTICE_PREFIX,
    ),
    (
        r"^ ?(?:copyright|\d{4}) .{0,120}?(?=all rights|alle rechte|tous droits|todos los derechos)",
        "",
    ),
    (
        r"^ ?neither the name of .{1,100} nor the names",
        "neither the name nor the names",
    ),
    (r"\b(non|no|share) (commercial|deriv|alike)", "$1$2"),
    (r"\bnoderiv(?:s|ative works)\b", "noderivatives"),
    (
        r"\b(?:the|an?|licen[cs]es?|version|v|only|or (?:any )?later)\b|\bv(?=\d)|(?<=\d) 0\b",
        "",
    ),
    (r"(?<=gpl)v?(?=\d)| +", " "),
)

# A notice may list several licences. Each name may be followed by a clause that starts with one of these words.
CONJUNCTION_PATTERN = r" (?:or|and)(?: under)? "
TRAILING_CLAUSE_PATTERN = (
    r" (?:see|for|which|that|unless|except|as|with|without|found|please|you|so|in|at|copy|additional|https?|www"
    r"|international|unported|generic|universal|public domain)\b.*"
)

# Every sentence that normalises to a notice contains one of these keywords.
_NOTICE_KEYWORDS = ("under", "licen", "subject", "governed")
_UNKNOWN_SENTENCE = "?"


def _normalize_sentence(sentence: Column) -> Column:
    return trim(
        reduce(
            lambda text, rule: regexp_replace(text, *rule),
            NORMALIZATION_RULES,
            sentence,
        )
    )


def _typed_literal(value: Any, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _build_sentence_keys(
    spark: SparkSession, variants: Sequence[str]
) -> dict[str, str]:
    """Map each sentence variant to its lookup key, using the same normalisation expression as the input texts."""
    keys = (
        spark.range(1)
        .select(
            transform(_typed_literal(variants, "array<string>"), _normalize_sentence)
        )
        .first()[0]
    )
    return dict(zip(variants, keys))


def _select_prefilter_keywords(variant_to_key: Mapping[str, str]) -> list[str]:
    """Greedily select keywords that cover every known sentence. Texts with none of them can skip sentence splitting."""
    keywords = list(_NOTICE_KEYWORDS)
    uncovered = [
        set(key.split()) or {""}
        for variant, key in variant_to_key.items()
        if not any(keyword in variant for keyword in keywords)
    ]
    while uncovered := [words for words in uncovered if words.isdisjoint(keywords)]:
        counts = Counter(word for words in uncovered for word in words)
        keywords.append(
            max(sorted(counts), key=lambda word: (min(len(word), 6), counts[word]))
        )
    return keywords


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, Sequence[str]] = SENTENCES,
    rules: Sequence[LicenceRule] = RULES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add `licences`, `licence_category` and `licence_sentences` to `docs`, replacing any columns with those names.

    They hold the sorted IDs of all detected licences, the most restrictive of their categories (null if none), and the
    IDs of the known sentences in text order. Matching ignores case, punctuation, comment markers and line wrapping, as
    well as a notice's subject and trailing clause. A notice or SPDX expression matches every licence that it lists.
    A sentence that merely mentions a licence does not match. No shuffle is required.

    Null or empty texts have no licence, and long texts are not truncated. If several rules match the same sentences,
    the first takes precedence. Rows are scanned independently, so duplicate rows get the same result and empty input
    produces empty output.
    """
    variant_to_id = {
        variant.lower(): sentence_id
        for sentence_id, variants in sentences.items()
        for variant in variants
    }
    variant_to_key = _build_sentence_keys(docs.sparkSession, list(variant_to_id))
    key_to_id = {
        variant_to_key[variant]: sentence_id
        for variant, sentence_id in variant_to_id.items()
    }
    id_sequence = _evaluate_once(
        lower(text_or_empty(text_column)),
        lambda text: _match_sentence_ids(
            text, key_to_id, _select_prefilter_keywords(variant_to_key)
        ),
    )
    result = _evaluate_once(
        id_sequence, lambda sentence_ids: _apply_rules(sentence_ids, rules)
    )
    return with_struct_fields(
        docs, result, ["licences", "licence_category", "licence_sentences"]
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def _match_sentence_ids(
    text: Column, key_to_id: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Return the sentence IDs of a lower-cased text, joined by `><`."""
    id_lookup = _typed_literal(key_to_id, "map<string, string>")

    def contains_keyword(column: Column) -> Column:
        return reduce(or_, (column.contains(keyword) for keyword in keywords))

    def match_listed_licences(notice: Column) -> Column:
        parts = split(substr(notice, lit(len(NOTICE_PREFIX) + 2)), CONJUNCTION_PATTERN)
        keys = transform(parts, lambda part: concat(lit(f"{NOTICE_PREFIX} "), part))
        matched_ids = transform(
            keys,
            lambda key: try_element_at(
                id_lookup, regexp_replace(key, TRAILING_CLAUSE_PATTERN, "")
            ),
        )
        return _evaluate_once(
            array_join(matched_ids, "><"), lambda joined: when(joined != "", joined)
        )

    def look_up_key(key: Column) -> Column:
        return coalesce(
            try_element_at(id_lookup, key),
            when(key.startswith(f"{NOTICE_PREFIX} "), match_listed_licences(key)),
        )

    def match_sentence(sentence: Column) -> Column:
        return when(
            contains_keyword(sentence),
            _evaluate_once(_normalize_sentence(sentence), look_up_key),
        )

    def match_passage(passage: Column) -> Column:
        """Match a passage whose line breaks may wrap or end a sentence. Unless its lines yield several IDs, try the
        whole passage, then the passage without its first line (a heading), before falling back to per-line matches.
        """
        multiline_match = coalesce(
            match_sentence(passage),
            match_sentence(regexp_replace(passage, r"\A\s*+.*\n", "")),
        )

        def select_match(line_ids: Column) -> Column:
            preferred_match = when(
                (size(line_ids) > 1) & ~array_join(line_ids, "><").contains("><"),
                multiline_match,
            )
            return coalesce(
                preferred_match, array_join(line_ids, "><", _UNKNOWN_SENTENCE)
            )

        return _evaluate_once(
            transform(split(btrim(passage, lit(" \t\r\n")), "\n"), match_sentence),
            select_match,
        )

    id_sequence = array_join(
        transform(split(text, SENTENCE_END_PATTERN), match_passage), "><"
    )
    return when(contains_keyword(text), id_sequence).otherwise(_UNKNOWN_SENTENCE)


def _apply_rules(id_sequence: Column, rules: Sequence[LicenceRule]) -> Column:
    def compile_rule(rule: LicenceRule) -> dict[str, Any]:
        gap_pattern = f"(?:<{re.escape(_UNKNOWN_SENTENCE)}>){{0,{rule.gap}}}"
        pattern = gap_pattern.join(
            f"<{re.escape(sentence_id)}>" for sentence_id in rule.sentences
        )
        if rule.preamble:
            pattern = f"(?:<{re.escape(rule.preamble)}>{gap_pattern}){{0,8}}{pattern}"
        severity = CATEGORIES.index(rule.category)
        return {
            "licence": rule.licence,
            "severity": severity,
            "opening": rule.sentences[0],
            "pattern": pattern,
        }

    def apply_rule(state: Column, rule: Column) -> Column:
        matched_state = struct(
            regexp_replace(state.rest, rule.pattern, lit("<>")).alias("rest"),
            array_append(state.fitting, rule).alias("fitting"),
        )
        return when(
            state.rest.contains(rule.opening) & rlike(state.rest, rule.pattern),
            matched_state,
        ).otherwise(state)

    def build_result(state: Column) -> Column:
        strictest_category = get(
            _typed_literal(CATEGORIES, "array<string>"),
            array_max(state.fitting.severity),
        )
        return struct(
            sort_array(array_distinct(state.fitting.licence)).alias("licences"),
            strictest_category.alias("licence_category"),
            array_remove(split(id_sequence, "><"), _UNKNOWN_SENTENCE).alias(
                "licence_sentences"
            ),
        )

    rules_schema = (
        "array<struct<licence string, severity int, opening string, pattern string>>"
    )
    bracketed_ids = concat(lit("<"), id_sequence, lit(">"))
    initial_state = struct(
        bracketed_ids.alias("rest"), _typed_literal([], rules_schema).alias("fitting")
    )
    return aggregate(
        _typed_literal(list(map(compile_rule, rules)), rules_schema),
        initial_state,
        apply_rule,
        build_result,
    )
