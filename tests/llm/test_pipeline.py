import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from clicktrail.llm.frames import checkpoint_table
from clicktrail.llm.queries import read_corpus_table, resolve_tokenizer_path
from clicktrail.plans.runs import get_latest_output
from clicktrail.plans.verification import verify_run
from clicktrail.sources.tables import table_path
from tests.comparison import rows_of
from tests.llm import brute_force
from tests.llm.texts import replace_words, make_prose, with_conflicting_columns

BENCHMARK_ITEM = make_prose(1, 30)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def write_tables(folder, rows):
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), table_path(folder, "documents")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        table_path(folder, "benchmark"),
    )
    return str(folder)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    original_text = make_prose(2, 200)
    long_text = make_prose(3, 100_000)
    rows = [
        (None, make_prose(4, 50), "xx"),
        (1, original_text, "xx"),
        (1, original_text, "xx"),
        (2, long_text, None),
        (10, None, "xx"),
        (11, "", None),
        (12, "1234 !!!", "xx"),
        (20, original_text.replace(" ", "\n"), "xx"),
        (30, replace_words(original_text, [7, 90], "n"), "xx"),
        (40, f"{make_prose(5, 80)} {BENCHMARK_ITEM}", "xx"),
    ]
    data_dir = write_tables(tmp_path, rows)
    conflicting_columns = "score", "digest", "kept", "item_id", "n_tokens", "decoded"
    docs = input_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir), *conflicting_columns
    )
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = checkpoint_table(stage(spark, docs, data_dir))
        ids_per_stage.append([doc_id for (doc_id,) in rows_of(docs, "doc_id")])
    assert ids_per_stage == [
        [None, 1, 1, 2, 20, 30, 40],
        [None, 1, 2, 30, 40],
        [None, 1, 2, 40],
        *[[None, 1, 2]] * 2,
    ]

    token_ids = brute_force.load_tiktoken_encoding(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    ).encode_ordinary(long_text)
    assert rows_of(docs.where("doc_id = 2"), "token_ids", "n_tokens", "round_trip") == [
        (token_ids, len(token_ids), True)
    ]
    assert rows_of(docs, "decoded") == [("other",)] * 3


def test_job_reports_stage_row_counts_and_passes_verification(
    spark, tmp_path, output, capsys
):
    texts = [
        make_prose(2, 60),
        make_prose(2, 60),
        "42",
        f"{make_prose(5, 80)} {BENCHMARK_ITEM}",
    ]
    data_dir = write_tables(
        tmp_path, [(doc_id, text, "xx") for doc_id, text in enumerate(texts)]
    )
    corpus_pipeline.main([data_dir, output.path, "--run-id", "books"])
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == [
        "4",
        "3",
        "2",
        "2",
        "1",
        "1",
    ]
    encoded_df = (
        get_latest_output(output / "books" / "byte_pair_encoding") / "documents"
    ).read_table()
    assert rows_of(encoded_df, "doc_id", "round_trip") == [(0, True)]
    assert verify_run(output / "books", output / "report").passed


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()
