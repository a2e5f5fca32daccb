"""Tests for URL filtering. All URLs are synthetic."""

import duckdb
import pytest

from clicktrail.llm.queries import URL_RULES, url_filter
from clicktrail.llm.queries_sql import URL_FILTER_SQL
from clicktrail.llm.url_examples import generate_url_examples
from clicktrail.llm.url_filter import UrlClassifier, UrlRule, classify_urls
from clicktrail.operators.counting import create_literal_df
from clicktrail.sources.tables import table_path
from tests.comparison import rows_of
from tests.llm import brute_force
from tests.llm.texts import plan_uses_python, with_conflicting_columns

BLOCK_ALL_CLASSIFIER = UrlClassifier(weights=(0.0,), intercept=5.0, ngram_lengths=(3,))

# Handwritten, independently of the templates that generate the training examples.
HELD_OUT_UNWANTED_URLS = """
    example.com/cialis-online-pharmacy rx-meds4u.example/order/generic-xanax luckyvegas-slots.example/play
    example.net/reviews/top-10-casino-bonus-codes livepokerroom.example/ example.org/dl/photo-editor-crack-keygen
    freeporntube.example/videos/12 hot-girls-cams.example/live example.com/claim-your-prize-winner
    swiss-replica-rolex.example/watches bitcoin-doubler.example/invest example.net/instant-payday-loans-bad-credit
    nulledthemes.example/ sports-betting-tips.example/today example.com/weight-loss-miracle-gummies
""".split()
HELD_OUT_BENIGN_URLS = """
    docs.example.org/current/logical-replication.html example.com/nutcracker-ballet example.com/recipes/shrimp-scampi
    middlesex.example.edu/admissions example.org/young-adult-fiction-books example.net/timetable/time-slots
    example.com/tibet-trekking example.org/specialists/cardiology example.com/blog/torrential-rain-in-spain
    example.net/manual/serial-port example.org/nobel-prize-in-physics example.com/how-to-fix-a-crack-in-plaster
    example.com/pillow-covers hospital.example/departments example.org/downloads/annual-report.pdf
""".split()


def pages(spark, urls):
    return create_literal_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def test_query_rule_matches_agree_with_reference_sql(spark, corpus_tables):
    expected = duckdb.read_parquet(table_path(corpus_tables, "pages")).query(
        "pages", URL_FILTER_SQL
    )
    result_df = url_filter(spark, corpus_tables)
    rule_verdicts_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert rows_of(rule_verdicts_df) == sorted(expected.fetchall())
    assert (
        not plan_uses_python(result_df)
        and "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_applies_longest_matching_rule_and_falls_back_to_classifier(spark):
    long_path = "/es/" + "x" * 100_000
    cases = {
        "HTTP://WWW.Example.ORG/es/A?b#c": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?next=/es/": ("example.org", "", None, "block"),
        "https://example.org:80/": ("example.org:80", "/", None, "block"),
        "x://com/fr/\n#ftp://org/": ("com", "/fr/\n", "com/fr/", "allow"),
        "https://ÉCOLE.cyborg/": ("École.cyborg", "/", None, "block"),
        f"https://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    classified_df = classify_urls(
        with_conflicting_columns(
            pages(spark, cases), "host", "PATH", "rule", "verdict"
        ),
        BLOCK_ALL_CLASSIFIER,
        URL_RULES,
    )
    assert [
        row[1:]
        for row in rows_of(classified_df, "page_id", "host", "path", "rule", "verdict")
    ] == list(cases.values())


def test_first_rule_wins_ties_for_every_duplicate_url(spark):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/xy")]
    assert (
        rows_of(
            classify_urls(
                pages(spark, ["http://a.org/xy"] * 2), BLOCK_ALL_CLASSIFIER, rules
            ),
            "verdict",
        )
        == [("allow",)] * 2
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return UrlClassifier.fit(generate_url_examples(spark))


def test_classifier_is_accurate_on_held_out_urls_and_matches_reference_scores(
    spark, classifier
):
    urls = [
        f"https://{url}"
        for url in [
            *HELD_OUT_UNWANTED_URLS,
            *HELD_OUT_BENIGN_URLS,
            "É.example/ç_1?x",
            "",
        ]
    ]
    predictions = rows_of(
        classify_urls(pages(spark, urls), classifier),
        "page_id",
        "host",
        "path",
        "block_score",
        "verdict",
    )
    model_params = classifier.weights, classifier.intercept, classifier.ngram_lengths
    assert [row[3] for row in predictions] == pytest.approx(
        [brute_force.block_score(*row[1:3], *model_params) for row in predictions]
    )
    blocked_ids = {row[0] for row in predictions if row[4] == "block"}
    true_positives = len(blocked_ids & set(range(len(HELD_OUT_UNWANTED_URLS))))
    assert true_positives >= 0.85 * len(
        HELD_OUT_UNWANTED_URLS
    ) and true_positives >= 0.85 * len(blocked_ids)
    assert 0 in blocked_ids and blocked_ids.isdisjoint(
        range(len(HELD_OUT_UNWANTED_URLS), len(HELD_OUT_UNWANTED_URLS) + 3)
    )


def test_classifier_generalises_to_unseen_urls(spark, classifier):
    unwanted_urls = [
        "mega-casino.example/win",
        "www.pokerslots.example.net/",
        "example.com/buy-viagra",
        "x.warez.example/",
    ]
    benign_urls = [
        "physics.example.edu/notes",
        "www.quillfield.example.net/de/12",
        "example.com/bread",
        "trains.example/",
    ]
    classified_df = classify_urls(
        pages(spark, [f"https://{url}" for url in unwanted_urls + benign_urls]),
        classifier,
    )
    assert [verdict for _, verdict in rows_of(classified_df, "page_id", "verdict")] == [
        "block"
    ] * 4 + ["allow"] * 4


def test_blocks_nothing_unless_trained_on_both_classes(spark):
    training_df = create_literal_df(
        spark,
        [(None, True), ("http://a.example/", None)],
        "url string, blocked boolean",
    )
    untrained_classifier = UrlClassifier.fit(training_df)
    assert rows_of(
        classify_urls(pages(spark, ["http://a.example/"]), untrained_classifier),
        "verdict",
    ) == [("allow",)]
    assert classify_urls(pages(spark, []), untrained_classifier).isEmpty()
