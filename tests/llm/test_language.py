import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clicktrail.llm.language import LanguageModel, NGrams
from clicktrail.llm.queries import language_id
from clicktrail.operators.counting import create_literal_df
from clicktrail.sources.tables import table_path
from tests.comparison import rows_of
from tests.llm.texts import documents, make_prose, with_conflicting_columns

# Synthetic languages, each with a distinct set of syllables.
LANGUAGES = {
    "aa": "ka lo mi nu".split(),
    "bb": "sch üt ber ng".split(),
    "cc": "да не то ли".split(),
}


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_prose(seed, 5_000, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(5)
    ]
    return LanguageModel.fit(
        make_labelled_df(spark, [*rows, (make_prose(9, 999, LANGUAGES["bb"]), None)])
    )


def test_scores_match_reference_naive_bayes(spark):
    def ngrams(text):
        return [
            f" {text} "[start : start + size]
            for size in (1, 2)
            for start in range(len(text) + 3 - size)
        ]

    counts = {"x": Counter(ngrams("ab ab") + ngrams("b")), "y": Counter(ngrams("bba"))}
    vocabulary = counts["x"].keys() | counts["y"].keys()

    def class_score(lang, prior):
        total = counts[lang].total() + len(vocabulary)
        likelihoods = [
            (counts[lang][gram] + 1) / total
            for gram in ngrams("abc")
            if gram in vocabulary
        ]
        return prior * math.prod(likelihoods) ** (1 / 2)

    rows = [("Ab, 12 AB!", "x"), ("b", "x"), ("bba", "y")]
    fitted_model = LanguageModel.fit(
        make_labelled_df(spark, rows), ngrams=NGrams(longest=2), smoothing=1
    )
    (lang,), (score,) = fitted_model.judge(pa.array(["abc"]))
    assert (lang, score) == (
        "x",
        pytest.approx(
            class_score("x", 2) / (class_score("x", 2) + class_score("y", 1))
        ),
    )


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, corpus_tables, tmp_path
):
    rows = pq.read_table(table_path(corpus_tables, "documents")).to_pylist()
    held_out = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    relabelled = [
        {**row, "lang": "xx"} if row["doc_id"] in held_out else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), table_path(tmp_path, "documents"))

    predictions = rows_of(language_id(spark, str(tmp_path)))
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    held_out_predictions = {
        doc_id: lang for doc_id, is_held_out, lang, _ in predictions if is_held_out
    }
    assert held_out_predictions.keys() == held_out.keys()
    assert len(held_out_predictions.items() & held_out.items()) >= 0.97 * len(held_out)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    mostly_bb_text = (
        make_prose(1, 50_000, LANGUAGES["aa"])
        + " "
        + make_prose(2, 250_000, LANGUAGES["bb"])
    )
    rows = [
        (None, "ДА"),
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (4, mostly_bb_text),
        (5, "kalo"),
        (5, "kalo"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    predictions = rows_of(model.predict(docs), "doc_id", "lang_pred", "score")
    assert [(lang, round(score)) for _, lang, score in predictions] == [
        ("cc", 1),
        *[("und", 0)] * 3,
        ("bb", 1),
        *[("aa", 1)] * 2,
    ]
    identified_df = model.keep_identified(docs)
    assert (
        identified_df.columns == docs.columns
        and rows_of(identified_df, "score") == [("other",)] * 4
    )
    assert model.predict(documents(spark, {})).isEmpty()


def test_filters_out_text_in_unseen_script(spark, model):
    docs = documents(
        spark,
        {
            1: make_prose(1, 40, "αβγδ εζηθ ικλμ".split()),
            2: make_prose(2, 40, LANGUAGES["cc"]),
        },
    )
    assert rows_of(model.keep_identified(docs), "doc_id") == [(2,)]


def test_breaks_ties_by_language_sort_order(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(
            spark, [("same", "y"), ("same", "x"), (None, "y"), (None, "x")]
        )
    )
    assert rows_of(
        tied_model.predict(documents(spark, {1: "same"})), "lang_pred", "score"
    ) == [("x", pytest.approx(0.5))]


def test_predicts_undetermined_without_training_labels(spark):
    untrained_model = LanguageModel.fit(make_labelled_df(spark, [("words", None)]))
    assert rows_of(
        untrained_model.predict(documents(spark, {1: "words"})), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert rows_of(
        untrained_model.keep_identified(
            documents(spark, {1: "words", 2: "42", 3: None})
        ),
        "doc_id",
    ) == [(1,)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        LanguageModel.fit(spark.range(300).selectExpr("'text' AS text", "id AS lang"))
