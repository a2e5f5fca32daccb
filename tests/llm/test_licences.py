import random
import textwrap

import pytest

from clicktrail.llm.licence_catalogue import RULES, SENTENCES, LicenceRule
from clicktrail.llm.licences import scan_licences
from clicktrail.llm.queries import licence_scan
from tests.comparison import rows_of
from tests.llm import brute_force
from tests.llm.notices import NON_LICENCE_MENTIONS, NOTICES
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    plan_uses_python,
    with_conflicting_columns,
)


def stated(*names: str) -> str:
    return " ".join(
        f"{SENTENCES[name][-1]}." if name in SENTENCES else name for name in names
    )


def as_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(text, 60), " * ")


BSD = ("bsd.grant", "1.", "bsd.source", "2.", "bsd.binary")
CUSTOM_ENDORSEMENT_CLAUSE = stated("bsd.endorsement").replace(
    "the copyright holder", "Example Works"
)

CASES = {
    "This dataset is made available under the terms of the MIT licence.": ["MIT"],
    "a heading\nLICENSED UNDER CC-BY-SA 4.0\nand a footer": ["CC-BY-SA-4.0"],
    "# SPDX-License-Identifier: GPL-3.0-or-later\nimport os": ["GPL-3.0"],
    'Licensed under the Apache License,\n# Version 2.0 (the "License"); you may not': [
        "Apache-2.0"
    ],
    "Released under GPLv2. Released under LGPL v2.1! Tous droits réservés": [
        "GPL-2.0",
        "LGPL-2.1",
        "LicenseRef-All-Rights-Reserved",
    ],
    as_comment(
        f"This program is free software: {SENTENCES['gnu.general'][0]}, {stated('gnu.3')}"
    ): ["GPL-3.0"],
    "Copyright 2020 Example Works\n"
    + as_comment(stated("mit.grant", "mit.notice")): ["MIT"],
    as_comment(stated("reserved", *BSD, "3.", CUSTOM_ENDORSEMENT_CLAUSE)): [
        "BSD-3-Clause"
    ],
    stated(*BSD): ["BSD-2-Clause"],
    stated("mit.notice", "mit.grant"): [],
    stated("mit.grant", *["Filler."] * 5, "mit.notice"): [],
    "This file is not licensed under the MIT License.": [],
    "We compared the MIT License with CC BY 4.0 under controlled conditions.": [],
}


def detect_licence_lists(spark, texts, **catalogue):
    result = scan_licences(documents(spark, enumerate(texts)), **catalogue)
    return [licences for _, licences in rows_of(result, "doc_id", "licences")]


def test_detection_respects_wording_sentence_order_and_rule_precedence(spark):
    assert dict(zip(CASES, detect_licence_lists(spark, CASES))) == CASES


def test_detects_realistic_notices_and_ignores_non_licence_mentions(spark):
    expected = NOTICES | dict.fromkeys(NON_LICENCE_MENTIONS, [])
    assert dict(zip(expected, detect_licence_lists(spark, expected))) == expected


def test_scan_matches_brute_force(spark, corpus_texts):
    rng = random.Random(0)
    snippets = [
        *NOTICES,
        *CASES,
        *NON_LICENCE_MENTIONS,
        "All rights reserved.",
        "Filler.",
    ]
    mixed_texts = [
        rng.choice([" ", "\n", "\n\n"]).join(rng.sample(snippets, 4))
        for _ in range(200)
    ]
    texts = [*mixed_texts, *corpus_texts.values()]
    assert detect_licence_lists(spark, texts) == list(map(brute_force.licences, texts))


def test_every_rule_matches_its_own_sentences(spark):
    assert detect_licence_lists(spark, [stated(*rule.sentences) for rule in RULES]) == [
        [rule.licence] for rule in RULES
    ]


def test_supports_custom_catalogue(spark):
    catalogue = {
        "sentences": {"ask": ["Ask first"], "pay": ["Then pay"]},
        "rules": [LicenceRule("Own", "proprietary", ("ask", "pay"), gap=0)],
    }
    assert detect_licence_lists(
        spark, ["Ask first. Then pay.", "Ask first. Wait. Then pay."], **catalogue
    ) == [["Own"], []]


@pytest.mark.parametrize(
    ("phrase", "licence"),
    [
        ("MIT License", "MIT"),
        ("Apache License", "Apache-2.0"),
        ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("GNU", "GPL-3.0"),
    ],
)
def test_query_detects_licence_notices_in_corpus(
    spark, corpus_tables, corpus_texts, phrase, licence
):
    result = licence_scan(spark, corpus_tables)
    actual = {
        doc_id: licence in licences.split(",")
        for doc_id, licences in rows_of(result, "doc_id", "licences")
    }
    assert actual == {doc_id: phrase in text for doc_id, text in corpus_texts.items()}
    assert not plan_uses_python(result)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = f"Licensed under MIT. {make_prose(1, 100_000)} under{' ' * 200_000}x. Licensed under CC BY-NC 4.0."
    rows = [
        (None, None),
        (1, long_text),
        *[(2, "All rights reserved")] * 2,
        *((3, text) for text in EDGE_CASE_TEXTS),
    ]
    result = scan_licences(with_conflicting_columns(documents(spark, rows), "licences"))
    assert rows_of(result, "doc_id", "licence_category", "licence_sentences") == [
        (None, None, []),
        (1, "non_commercial", ["notice.MIT", "notice.CC-BY-NC-4.0"]),
        *[(2, "proprietary", ["reserved"])] * 2,
        *[(3, None, [])] * len(EDGE_CASE_TEXTS),
    ]
    assert scan_licences(documents(spark, {})).isEmpty()
