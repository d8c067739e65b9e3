"""Test that scalar parsers accept only their documented formats and return null otherwise."""

import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings, strategies

from scorelake.functions import bodies, cleaning
from scorelake.functions.quoting import validate_identifier, literal
from tests.support import create_df, session_config

PARSING_CASES = {
    cleaning.valid_date: {
        "2024-02-29": date(2024, 2, 29),
        "1900-01-01": date(1900, 1, 1),
        **dict.fromkeys(
            ["2023-02-29", "1899-12-31", "2024-2-09", "2024-02-09\n", "2024", ""]
        ),
    },
    cleaning.integer: {
        "-7": -7,
        "007": 7,
        **dict.fromkeys(["+7", "7.0", " 7", "2147483648", "٣", "-"]),
    },
    cleaning.decimal: {
        ".280": 0.28,
        "-3": -3.0,
        "3.25": 3.25,
        **dict.fromkeys(["NaN", "Infinity", "--", ".---", "1e3", "1.", "1d"]),
    },
    cleaning.clock_seconds: {
        "7": 420,
        "0:09": 9,
        "120:59": 7259,
        **dict.fromkeys(["12:75", "1:5", "1000", "DNP", ":30"]),
    },
    cleaning.trimmed: {"  Łu Ka ": "Łu Ka", "\tx": "\tx", "  ": None},
    cleaning.upper_code: {" ff ": "FF", "": None},
}


def evaluate_expression(spark, expression, values, sql_type="STRING"):
    df = create_df(spark, f"value {sql_type}", *((value,) for value in values))
    return [result for (result,) in df.selectExpr(expression).collect()]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("rule", PARSING_CASES, ids=lambda rule: rule.__name__)
def test_parses_strings_strictly(spark, rule, ansi):
    cases = PARSING_CASES[rule] | {None: None}
    with session_config(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, rule("value"), cases) == list(cases.values())


def test_non_finite_values_become_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(
        spark, cleaning.finite_or_null("value"), values, "DOUBLE"
    ) == [1.5, -1e308, *4 * [None]]


@settings(max_examples=25, deadline=None, database=None)
@given(
    lines=strategies.lists(
        strategies.lists(
            strategies.text('aé, "\\', max_size=5), min_size=2, max_size=4
        ),
        min_size=1,
    ),
    ending=strategies.sampled_from(["\n", "\r\n"]),
    mark=strategies.sampled_from(["", "\N{BOM}"]),
)
def test_csv_round_trip(spark, lines, ending, mark):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(lines)
    all_lines_expr = (
        f"array({bodies.csv_header('value')}) || {bodies.csv_lines('value')}"
    )
    assert evaluate_expression(spark, all_lines_expr, [mark + buffer.getvalue()]) == [
        lines
    ]


def test_long_csv_field_is_not_truncated(spark):
    body = 'id,text\n1,"' + 'a "", ' * 50_000 + '"'
    assert evaluate_expression(spark, bodies.csv_lines("value"), [body]) == [
        [["1", 'a ", ' * 50_000]]
    ]


def test_json_body_must_be_single_complete_object(spark):
    # The malformed bodies are synthetic.
    valid_body = '{"ids":[1]}'
    malformed_bodies = [
        valid_body[:-1],
        valid_body + " x",
        f"[{valid_body}]",
        f"{valid_body},{valid_body}",
        "<html>",
        "",
        None,
    ]
    ids_expr = bodies.json_object("value", "ids ARRAY<INT>") + ".ids"
    assert evaluate_expression(
        spark, ids_expr, [f" {valid_body}\n", *malformed_bodies]
    ) == [[1], *len(malformed_bodies) * [None]]


def test_fallback_parser_returns_records_or_raises_for_valid_json(spark):
    ids_expr = bodies.json_object("value", "ids ARRAY<VARIANT>") + ".ids"
    int_ids_expr = f"transform({ids_expr}, id -> {bodies.json_value('id', 'INT')})"
    valid_bodies = [
        '{"ids":[9],"ids":[1,"x"]}',
        '{"note":"' + "x" * 21_000_000 + '","ids":[2]}',
    ]
    assert evaluate_expression(spark, int_ids_expr, [*valid_bodies, "{'ids':[3]}"]) == [
        [1, None],
        [2],
        None,
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        evaluate_expression(spark, int_ids_expr, ['{"a":1,"a":2,"ids":"no list"}'])


@pytest.mark.parametrize(
    ("sql_type", "expected"),
    [
        ("INT", [7, None, None, None, None, None]),
        ("DOUBLE", [7.0, None, 1.5, 3e9, None, None]),
        ("STRING", [None, "7", None, None, None, None]),
    ],
)
def test_json_type_mismatch_returns_null(spark, sql_type, expected):
    values = ["7", '"7"', "1.5", "3000000000", "true", "[7]"]
    assert (
        evaluate_expression(
            spark, bodies.json_value("parse_json(value)", sql_type), values
        )
        == expected
    )


def test_sql_literal_round_trip(spark):
    text = "O'Lin \\' -- \"x\""
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


@pytest.mark.parametrize("name", ["", "a.b", "../a", "a; DROP TABLE b"])
def test_rejects_unsafe_identifiers(name):
    with pytest.raises(ValueError):
        validate_identifier(name)
