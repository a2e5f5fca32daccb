import json
from pathlib import Path

import pytest

from clicktrail.cli import CHECK_FAILED, INPUT_MISSING, SUCCESS, main
from clicktrail.contract import SHOP_CONTRACT, ColumnRule
from clicktrail.sources.tables import table_path
from tests.samples import HEADER, as_line, click, season

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


def write_click_exports(folder: Path, clicks) -> Path:
    folder.mkdir()
    (folder / "export.csv").write_text(
        "".join(f"{line}\n" for line in [HEADER, *map(as_line, clicks)])
    )
    return folder


def test_exit_code_distinguishes_success_failure_and_missing_input(tmp_path):
    (tmp_path / "nothing").mkdir()
    assert (
        run_cli(
            "validate",
            write_click_exports(tmp_path / "good", [click()]),
            tmp_path / "out",
        )
        == SUCCESS
    )
    assert (
        run_cli(
            "validate",
            write_click_exports(tmp_path / "bad", [click(year=2009)]),
            tmp_path / "out",
        )
        == CHECK_FAILED
    )
    assert run_cli("validate", tmp_path / "absent", tmp_path / "out") == INPUT_MISSING
    assert run_cli("validate", tmp_path / "nothing", tmp_path / "out") == INPUT_MISSING


def test_hidden_export_file_fails_validation(tmp_path):
    (write_click_exports(tmp_path / "in", [click()]) / "_b.csv").write_text("broken")
    assert run_cli("validate", tmp_path / "in", tmp_path / "out") == CHECK_FAILED


def test_accepts_custom_json_contract(tmp_path):
    contract_path = tmp_path / "contract.json"
    contract_path.write_text(
        json.dumps(
            SHOP_CONTRACT.with_rule(ColumnRule("year", min_value=2008)).to_dict()
        )
    )
    exports_dir = write_click_exports(tmp_path / "in", [click(year=2009)])
    assert (
        run_cli("validate", exports_dir, tmp_path / "out", "--contract", contract_path)
        == SUCCESS
    )


def test_run_score_verify_and_publish_end_to_end(tmp_path, awkward_tables):
    run_args = (
        "run",
        write_click_exports(tmp_path / "in", season(10)),
        tmp_path / "runs",
        "--run-id",
        "first",
    )
    run_dir = tmp_path / "runs" / "first"
    assert run_cli(*run_args) == SUCCESS
    assert run_cli(*run_args) == CHECK_FAILED
    requests_path = table_path(awkward_tables, "scoring_requests")
    assert (
        run_cli("score", run_dir / "train", requests_path, tmp_path / "scored")
        == SUCCESS
    )
    assert {path.name for path in tmp_path.glob("scored/*/[a-z]*")} == {
        "predictions",
        "rejects",
    }

    assert run_cli("verify", run_dir, tmp_path / "reports") == SUCCESS
    next(run_dir.glob("describe/*/metrics.json")).write_text("{}")
    assert run_cli("verify", run_dir, tmp_path / "reports") == CHECK_FAILED
    assert run_cli("publish", run_dir / "train", run_dir / "describe") == SUCCESS


def test_quarantine_export_resend_and_stream_end_to_end(tmp_path, awkward_tables):
    log_path = table_path(awkward_tables, "click_log")
    assert run_cli("accept", log_path, tmp_path / "strict") == CHECK_FAILED
    assert run_cli("quarantine", log_path, tmp_path / "clean") == SUCCESS
    assert run_cli("export", tmp_path / "clean", tmp_path / "csv") == SUCCESS
    resent_path = table_path(awkward_tables, "resent_clicks")
    assert (
        run_cli("resend", tmp_path / "clean", resent_path, tmp_path / "corrected")
        == SUCCESS
    )
    assert (
        run_cli(
            "stream-clicks",
            "quality",
            next(tmp_path.glob("clean/*/quarantine")),
            tmp_path / "quality",
        )
        == SUCCESS
    )


def test_grade_fails_only_on_fatal_severity(tmp_path):
    (tmp_path / "levels.json").write_text('{"range": {"price": "warning"}}')
    exports_dir = write_click_exports(tmp_path / "in", [click(price=0)])
    assert (
        run_cli(
            "grade",
            exports_dir,
            tmp_path / "out",
            "--severities",
            tmp_path / "levels.json",
        )
        == SUCCESS
    )
    assert run_cli("grade", exports_dir, tmp_path / "out") == CHECK_FAILED


def test_prints_named_summary_from_incremental_stats(tmp_path, capsys):
    assert (
        run_cli(
            "describe-more",
            write_click_exports(tmp_path / "in", [click(month=5)]),
            tmp_path / "described",
        )
        == SUCCESS
    )
    assert run_cli("summary", tmp_path / "described", "month_coverage") == SUCCESS
    assert capsys.readouterr().out == "place,item,label,amount,pct\n1,5,,1,100.0\n"
    assert run_cli("summary", tmp_path / "described", "revenue") == INPUT_MISSING
    assert "top_countries" in capsys.readouterr().err
    assert run_cli("summary", tmp_path / "in", "top_countries") == INPUT_MISSING
    assert "summaries/top_countries.csv" in capsys.readouterr().err
