"""Builders for small test tables. All rows, including the deliberately corrupted text, are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.contract import CATEGORY_COLUMN, CLICK_COLUMNS, ORDER, PRODUCT_COLUMN
from clicktrail.operators.features import PREDICTORS
from clicktrail.sources.tables import SCHEMAS, table_path

MAX_BIGINT = 2**63 - 1
START_TIME = datetime(2008, 4, 1)

# Raw headers written by the shop's export tool, in CLICK_COLUMNS order.
RAW_HEADERS = (
    "year",
    "month",
    "day",
    "order",
    "country",
    "session ID",
    "page 1 (main category)",
    "page 2 (clothing model)",
    "colour",
    "location",
    "model photography",
    "price",
    "price 2",
    "page",
)
HEADER = ";".join(RAW_HEADERS)

CODEBOOK = [
    {"column_name": CATEGORY_COLUMN, "code": 1, "label": "coats"},
    {"column_name": CATEGORY_COLUMN, "code": 2, "label": ' hats, "wide" '},
    {"column_name": CATEGORY_COLUMN, "code": 4, "label": "soldes d'été\\\nfin"},
    {"column_name": "country", "code": 3, "label": ""},
    {"column_name": "Colour", "code": 1, "label": "another column"},
]


def click(**overrides) -> dict:
    """Build a valid first click, with `overrides` applied."""
    return {
        **dict.fromkeys(CLICK_COLUMNS, 1),
        "year": 2008,
        "month": 4,
        PRODUCT_COLUMN: "A1",
        "price": 30,
        **overrides,
    }


def session(session_id: int, categories: Iterable[int], **overrides) -> list[dict]:
    """Build a valid session that visits `categories` in order."""
    return [
        click(
            **{
                "session_id": session_id,
                ORDER: order,
                CATEGORY_COLUMN: code,
                **overrides,
            }
        )
        for order, code in enumerate(categories, 1)
    ]


def session_with_orders(
    session_id: int, orders: Iterable[int | None], **overrides
) -> list[dict]:
    """Build a session with the given click_order values, which may be invalid."""
    return [
        click(**{"session_id": session_id, ORDER: order, **overrides})
        for order in orders
    ]


def random_session(
    rng: random.Random, session_id: int, length: int, stay: float = 0.75, **overrides
) -> list[dict]:
    """Build a valid session of random product views that stays in its category with probability `stay`."""
    clicks, category, country = (
        [],
        rng.randint(1, 4),
        rng.choice([3, 3, 3, rng.randint(1, 47)]),
    )
    for order in range(1, length + 1):
        attributes = {
            name: rng.randint(1, max_code)
            for name, max_code in {
                "colour": 14,
                "location": 6,
                "price_2": 2,
                "page": 5,
            }.items()
        }
        product = (
            f"{'ABCP'[category - 1] if rng.random() < 0.95 else 'K'}{rng.randint(1, 6)}"
        )
        base_fields = {
            "session_id": session_id,
            ORDER: order,
            CATEGORY_COLUMN: category,
            PRODUCT_COLUMN: product,
        }
        clicks.append(
            click(
                **{
                    **base_fields,
                    **attributes,
                    "country": country,
                    "price": rng.randint(10, 90),
                    **overrides,
                }
            )
        )
        if rng.random() >= stay:
            category = rng.choice([code for code in (1, 2, 3, 4) if code != category])
    return clicks


def season(sessions_per_month: int = 40, seed: int = 1) -> list[dict]:
    """Generate valid clicks for all five months, with every label present in every split."""
    rng = random.Random(seed)
    return [
        row
        for month in range(4, 9)
        for session_id in range(1, sessions_per_month + 1)
        for row in random_session(
            rng,
            session_id,
            rng.choice([1, 2, 3, 5, 6, 10, 11, 20, 21]),
            month=month,
            day=rng.randint(1, 31),
        )
    ]


def to_log_rows(clicks: Sequence[Mapping]) -> list[dict]:
    """Add a sequential `line_id` and `received_at` timestamps one minute apart, unless a click already has them."""
    return [
        {
            "line_id": line_id,
            "received_at": START_TIME + timedelta(minutes=line_id),
            **row,
        }
        for line_id, row in enumerate(clicks, 1)
    ]


def as_line(row: Mapping, columns: Sequence[str] = CLICK_COLUMNS) -> str:
    return ";".join("" if row[name] is None else str(row[name]) for name in columns)


def make_export_lines(
    file_name: str,
    lines: Iterable[str | Mapping],
    header: str | None = HEADER,
    step: int = 1,
) -> list[dict]:
    """Build the `export_lines` rows for one file, with line numbers `step` apart."""
    texts = [
        line if isinstance(line, str) else as_line(line)
        for line in ([header] if header is not None else []) + list(lines)
    ]
    return [
        {"file_name": file_name, "line_no": position * step, "line_text": text}
        for position, text in enumerate(texts, 1)
    ]


def request(request_id: int, **overrides) -> dict:
    """Build a valid scoring request for a session's first click, with `overrides` applied."""
    return {
        **dict.fromkeys(PREDICTORS, 1),
        "request_id": request_id,
        "prev_main_category": 0,
        "requested_at": START_TIME,
        **overrides,
    }


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_click_log_df(spark: SparkSession, clicks: Sequence[Mapping]) -> DataFrame:
    return table(spark, "click_log", to_log_rows(clicks))


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table to `folder` as Parquet. Tables not passed in are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), table_path(folder, name)
        )
    return str(folder)


def _edge_case_log(rng: random.Random) -> list[dict]:
    crawler_session = random_session(rng, 900, 2_300, stay=0.998, month=5)
    clicks = [
        *season(12),
        *crawler_session,
        *crawler_session[1020:1030],
        *random_session(rng, 901, 1_025, month=7),
        *random_session(rng, 902, 1_026, month=8),
        *(row for row in random_session(rng, 903, 1_100) if row[ORDER] != 1_026),
        *session_with_orders(904, [1, 2, 4]),
        *session_with_orders(905, [2, 3]),
        *session_with_orders(906, [1, None]),
        *session_with_orders(907, [None, None]),
        *session_with_orders(908, [1, 2, MAX_BIGINT]),
        *session_with_orders(909, [-MAX_BIGINT - 1, -1, 0]),
        *session_with_orders(910, [*range(1, 32), *range(64, 70)]),
        *session_with_orders(911, [1] * 40),
        *session(912, [1, 2, 3]),
        *session(912, [1, 4], price=31),
        *session_with_orders(913, [1, 3]),
        *session_with_orders(913, [3], colour=2),
        *session(914, [1, 2], **{PRODUCT_COLUMN: "D007"}, day=31),
        *session(914, [2, 1], **{PRODUCT_COLUMN: "D7"}, day=30),
        *session(MAX_BIGINT, [3, 3]),
        *(
            click(session_id=920 + offset, **{PRODUCT_COLUMN: product})
            for offset, product in enumerate(
                ["", "a1", "A1\n", " A1", "Q1", "A١", "Ａ1", "A" * 3000, "😀", "A1;2"]
            )
        ),
        *(
            click(**{"session_id": 940 + offset, name: None})
            for offset, name in enumerate(CLICK_COLUMNS)
        ),
        *(click(session_id=960, colour=code) for code in [0, -3, *range(95, 105)]),
        *session_with_orders(961, [2], month=-1, day=123),
        *session_with_orders(962, [1], month=9),
        *[dict.fromkeys(CLICK_COLUMNS)] * 2,
    ]
    rng.shuffle(clicks)
    arrival_times = [
        datetime(2007, 12, 31, 23, 59, 59, 999_999),
        datetime(2008, 6, 1),
        datetime(2008, 6, 9),
        datetime(2008, 7, 1),
    ]
    line_ids = rng.sample(range(-50, 10 * len(clicks)), len(clicks))
    return [
        {
            **row,
            "line_id": line_id,
            "received_at": rng.choices(arrival_times, [6, 2, 1, 1])[0],
        }
        for row, line_id in zip(clicks, line_ids)
    ]


def _edge_case_exports(rng: random.Random) -> list[dict]:
    valid_clicks = session(500, [1, 2, 2])
    reversed_columns = CLICK_COLUMNS[::-1]
    shuffled_clicks = rng.sample(season(6), len(season(6)))
    return [
        *make_export_lines("season.csv", shuffled_clicks),
        *make_export_lines("long.csv", random_session(rng, 700, 1_100), step=7),
        *make_export_lines(
            "a.csv",
            [
                *session(10, [1, 1], day=2, country=9),
                *session(2, [3], day=2, country=9),
                *valid_clicks,
            ],
        ),
        *make_export_lines("B.csv", session(500, [4, 4, 4, 4])),
        *make_export_lines("é late.csv", session(500, [3])),
        *make_export_lines("ü refused.csv", session_with_orders(500, [2])),
        *make_export_lines(
            "crlf.csv",
            [
                "",
                "\r",
                f"\ufeff{HEADER.upper()}\r",
                as_line(click(session_id=501)) + "\r",
                "\r",
            ],
            header=None,
        ),
        *make_export_lines(
            "turned.csv",
            [f"x;{as_line(click(session_id=502), reversed_columns)};beyond"],
            header=";".join(["Référent", *reversed_columns]),
        ),
        *make_export_lines(
            "padded.csv", [click(session_id=" +0503 ", price="000000000000000012")]
        ),
        *make_export_lines("header_only.csv", []),
        *make_export_lines("blank.csv", ["", "\r"], header=None),
        *make_export_lines("short_header.csv", [], header="year;month"),
        *make_export_lines(
            "collision.csv",
            valid_clicks,
            header=f"{HEADER};Click Order; PRICE ;price;;?",
        ),
        *make_export_lines(
            "no_order.csv",
            [*valid_clicks, valid_clicks[0]],
            header=HEADER.replace("order", "rank"),
        ),
        *make_export_lines(
            "mistyped.csv",
            [
                click(price="3.0"),
                click(price=0, colour=99),
                click(price=None),
                click(page=" ", location="٣"),
            ],
        ),
        *make_export_lines(
            "mistyped_key.csv",
            [
                click(session_id="1" * 19),
                *session_with_orders(5, [2, 2]),
                click(day="\t1"),
            ],
        ),
        *make_export_lines(
            "cut.csv",
            [valid_clicks[0], "2008;4;1;2", ";", as_line(valid_clicks[2]) + "\r\r"],
        ),
        *make_export_lines(
            "repeats.csv",
            [
                *valid_clicks,
                as_line(valid_clicks[1]) + "\r",
                valid_clicks[1],
                *session_with_orders(6, [1, 3], **{PRODUCT_COLUMN: "a1 "}),
            ],
        ),
    ]


def _edge_case_resends() -> list[dict]:
    clicks_by_resend_id = {
        1: [
            *session(904, [1, 2, 3, 4]),
            *session(900, [2, 2], month=5),
            *session(990, [1]),
        ],
        5: [*session(904, [4, 4]), *session(904, [4]), *session(914, [3], day=31)],
        9: [
            *session_with_orders(904, [1, 3]),
            *session(905, [1, 9]),
            click(session_id=None),
            *session(991, [1]),
            *session(991, [2]),
        ],
        -2: session(992, [2, 1]),
    }
    return [
        {
            **row,
            "resend_id": resend_id,
            "resent_at": START_TIME - timedelta(days=resend_id),
        }
        for resend_id, rows in clicks_by_resend_id.items()
        for row in rows
    ]


def _edge_case_requests(rng: random.Random) -> list[dict]:
    invalid_cases = [
        {"colour": None, "price": 1001, "country": 48, "prev_main_category": 3},
        {"clicks_so_far": 501, "prev_main_category": 5, "current_main_category": None},
        {
            "distinct_categories_so_far": 2,
            "count_current_category_so_far": 2,
            "prev_main_category": 1,
        },
        {"clicks_so_far": 2},
        {"price": MAX_BIGINT, "distinct_categories_so_far": 0},
    ]
    valid_cases = [
        {
            "current_main_category": rng.randint(1, 4),
            "country": rng.randint(1, 47),
            "requested_at": START_TIME + timedelta(hours=7 * step),
        }
        for step in range(30)
    ]
    boundary_case = {
        "clicks_so_far": 500,
        "count_current_category_so_far": 500,
        "price": 1000,
        "prev_main_category": 4,
    }
    requests = [
        request(request_id, **overrides)
        for request_id, overrides in enumerate(
            [*invalid_cases, *valid_cases, boundary_case]
        )
    ]
    return requests + requests[3:9]


def _edge_case_predictions(rng: random.Random) -> list[dict]:
    well_formed_probs = [
        [0.7, 0.1, 0.1, 0.1],
        [0.25] * 4,
        [0.0, 1.0, 0.0, 0.0],
        [0.1, 0.3, 0.3, 0.3],
        [0.0] * 4,
    ]
    malformed_probs = [
        None,
        [],
        [0.5, 0.5],
        [0.2, None, 0.4, 0.4],
        [float("nan")] * 4,
        [1.5, -0.5, float("inf"), 0.0],
        [0.2] * 5,
    ]
    rows = []
    for example_id in range(60):
        true_class = rng.choice([1, 1, 2, 3, 3, 9, None])
        sampled_prediction = rng.choice([1, 1, 2, 2, 0])
        split = ("validation", "test", "Test")[example_id % 3]
        outputs = {
            ("twin", 1): (sampled_prediction, well_formed_probs[example_id % 5]),
            ("twin", 2): (sampled_prediction, well_formed_probs[1]),
            ("Twin's", 1): (sampled_prediction, well_formed_probs[example_id % 5]),
            ("ragged", 7): (sampled_prediction, malformed_probs[example_id % 7]),
            **(
                {("untried", 1): (true_class, well_formed_probs[0])}
                if split == "test"
                else {}
            ),
        }
        for (candidate_id, trial_no), (
            predicted_class,
            probabilities,
        ) in outputs.items():
            key_fields = {
                "example_id": example_id,
                "candidate_id": candidate_id,
                "trial_no": trial_no,
                "split": split,
            }
            rows.append(
                {
                    **key_fields,
                    "true_class": true_class,
                    "predicted_class": predicted_class,
                    "probabilities": probabilities,
                }
            )
    return rows + rows[::4]


def _to_records(column_names: str, rows: Iterable[Sequence]) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def awkward_tables() -> dict[str, list[dict]]:
    """Build edge cases for every table: nulls, duplicates, key conflicts, ties, extreme values and block boundaries."""
    rng = random.Random(7)
    digest = hashlib.sha256(b"abc").hexdigest()
    file_contents = {
        "ok": b"abc",
        "OK": b"abc",
        "empty": b"",
        "unreadable": None,
        "cut é": b"ab",
    }
    manifest_rows = [("ok", "r1", digest, 3)] * 2 + [
        ("ok", "r2", digest.upper(), 3),
        ("ok", "r3", None, 3),
        ("ok", "r4", digest, 4),
        ("ok", "r5", digest, None),
    ]
    contract_rules = [
        ("v1", "month", False, [4, None, 5], 5, None, "[45]"),
        ("v1", "page", True, [], None, None, None),
        ("v1", "colour", True, [None], None, None, ""),
        ("v1", PRODUCT_COLUMN, False, [1], 1, 2, r"A\d|'|K"),
        ("v1", "Price", False, None, 1, None, None),
        ("v2", "month", False, None, 5, None, "-"),
        ("v2", ORDER, True, None, -MAX_BIGINT - 1, MAX_BIGINT - 1, None),
        ("v2", "day", True, None, None, None, None),
    ]
    claims = [
        ("headline.months_count", "5.0"),
        ("a#headline.null_total", "-0"),
        ("a#b#headline.null_total", "0"),
        ("#headline.months_list", "[4, 5, 6, 7, 8]"),
        ("headline.months_count", "5\n"),
        ("headline.months_count", "5e0"),
        ("headline.months_count", "9" * 400),
        ("headline.months_count ", "5"),
        ("headline.top_country_label", ""),
        ("headline.price_min", None),
        (None, "1"),
    ]
    events = [
        (
            rng.randint(1, 150),
            rng.choice(
                [None, *(START_TIME + timedelta(hours=9 * step) for step in range(9))]
            ),
            rng.choice([1, 1, 2, None]),
            event_type,
        )
        for event_type in rng.choices(["view", "View", "view ", "", None], k=400)
    ]
    return {
        "click_log": _edge_case_log(rng),
        "export_lines": _edge_case_exports(rng),
        "resent_clicks": _edge_case_resends(),
        "scoring_requests": _edge_case_requests(rng),
        "prediction_log": _edge_case_predictions(rng),
        "artifact_files": _to_records(
            "file_path modified_at content",
            [(path, START_TIME, content) for path, content in file_contents.items()],
        ),
        "artifact_manifest": _to_records(
            "file_path run_id sha256 size_bytes",
            manifest_rows
            + [
                (path, "r1", digest, 3)
                for path in ("empty", "unreadable", "cut é", "lost")
            ],
        ),
        "codebook": CODEBOOK,
        "contract_rules": _to_records(
            "contract_version column_name nulls_allowed allowed_values min_value max_value match_pattern",
            contract_rules,
        ),
        "stated_figures": _to_records(
            "claim_id metric_ref stated",
            [(claim_id, *claim) for claim_id, claim in enumerate(claims)],
        ),
        "events": _to_records(
            "event_id ts user_id event_type",
            [*events, *events[:50], (999, START_TIME, 3, "alone")],
        ),
    }
