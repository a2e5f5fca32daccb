import pytest

from clicktrail.llm.staged_runs import run_pipeline
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.plans.runs import MANIFEST_FILE, Run, RunAlreadyCompletedError
from tests.comparison import rows_of
from tests.llm.texts import documents


@pytest.mark.parametrize(
    ("text_at_restart", "expected_calls", "kept"),
    [
        ("b", ["first", "second", "second"], [(2,)]),
        (None, ["first", "second", "first", "second"], []),
    ],
)
def test_resumed_run_reuses_completed_stages_unless_input_changed(
    spark, output, text_at_restart, expected_calls, kept
):
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.where("text IS NOT NULL")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        if len(calls) == 2:
            raise OSError("the cluster went away")
        return docs.where("doc_id > 1")

    def start_run(text):
        docs = documents(spark, {1: "a", 2: text, 3: None})
        stages = [("first", first_stage), ("second", second_stage)]
        return run_pipeline(
            Run(output, "books"),
            stages,
            docs,
            "",
            {"documents": TableFingerprint.of(docs)},
        )

    with pytest.raises(OSError):
        start_run("b")
    assert not (output / "books" / MANIFEST_FILE).exists()
    assert rows_of(start_run(text_at_restart), "doc_id") == kept
    assert calls == expected_calls
    with pytest.raises(RunAlreadyCompletedError):
        start_run("b")
