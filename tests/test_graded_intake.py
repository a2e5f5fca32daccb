import pytest

from clicktrail.contract import PRODUCT_COLUMN
from clicktrail.plans.graded_intake import grade_exports
from clicktrail.plans.runs import get_latest_output
from clicktrail.severities import Severities
from tests.comparison import rows_of
from tests.samples import session_with_orders, click, make_export_lines, session, table

SEVERITIES = Severities(
    {
        "range": {"*": "warning", "day": "fatal"},
        "pattern": {"*": "info"},
        "dtype": {"colour": "warning"},
    }
)


@pytest.fixture(scope="module")
def lines(spark):
    rows_by_file = {
        "good": session(1, [1, 2]),
        "noted": [click(**{PRODUCT_COLUMN: "a1"})],
        "warned": [
            *session_with_orders(1, [1, 2], price=0),
            click(session_id=2, price=-3, colour="red"),
            click(session_id=3),
        ],
        "bad": [click(day=32, price=0)],
    }
    return table(
        spark,
        "export_lines",
        [
            line
            for name, rows in rows_by_file.items()
            for line in make_export_lines(name, rows)
        ],
    )


def test_reports_all_issues_and_rejects_only_files_with_fatal_issues(
    spark, lines, output
):
    assert rows_of(grade_exports(lines, output, SEVERITIES)) == [
        ("bad", "FAIL", 2, 1, 1, 0, 0, 0),
        ("good", "PASS", 0, 0, 0, 0, 2, 0),
        ("noted", "PASS (warnings only)", 1, 0, 0, 1, 1, 1),
        ("warned", "PASS (warnings only)", 2, 0, 2, 0, 4, 3),
    ]
    folder = get_latest_output(output)
    issues_df, loaded_df = (
        (folder / name).read_table().where("file_name = 'warned'")
        for name in ("issues", "rows")
    )
    assert rows_of(
        issues_df, "severity", "rule", "column_name", "observed", "expected"
    ) == [
        (
            "warning",
            "dtype",
            "colour",
            "1 non-integer cell(s)",
            "values of type bigint",
        ),
        ("warning", "range", "price", "{-3, 0}", "at least 1"),
    ]
    assert rows_of(issues_df, "message")[1] == (
        "range fails for 3 cell(s) in price; expected at least 1.",
    )
    assert rows_of(loaded_df, "price", "colour") == [
        (-3, None),
        (0, 1),
        (0, 1),
        (30, 1),
    ]
    rejected_df = spark.read.json((folder / "refused_files").path)
    assert rows_of(rejected_df, "file_name", "issues.severity") == [
        ("bad", ["fatal", "warning"])
    ]


def test_all_issues_are_fatal_by_default(lines, output):
    assert rows_of(
        grade_exports(lines, output),
        "file_name",
        "issue_count",
        "fatal_count",
        "loaded_rows",
    ) == [
        ("bad", 2, 2, 0),
        ("good", 0, 0, 2),
        ("noted", 1, 1, 0),
        ("warned", 2, 2, 0),
    ]


@pytest.mark.parametrize(
    "levels",
    [
        {"header_collision": {"*": "info"}},
        {"range": {"prize": "info"}},
        {"range": {"price": "mild"}},
    ],
)
def test_invalid_severity_config_raises(levels):
    with pytest.raises(ValueError):
        Severities(levels)
