"""Tests for column expressions against hand-computed values. All data is synthetic."""

import csv
import io
import random
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.made_up import BYTE_ORDER_MARK, NO_BREAK_SPACE
from tillwright.functions.arithmetic import (
    MONEY_TYPE,
    at_least,
    at_most,
    divide_if_positive,
    safe_divide,
)
from tillwright.functions.csv_text import (
    cell_value,
    split_csv_cells,
    split_csv_lines,
    well_quoted,
)
from tillwright.functions.parsing import parse_exported, parse_strictly
from tillwright.functions.product_keys import (
    complete_product_key,
    loose_product_key,
    normalize_size_loose,
    strict_product_key,
    normalize_size_strict,
)
from tillwright.functions.text import trim_whitespace

PRODUCT_SCHEMA = "brand bigint, description string, size string"
# Python treats the four separator control characters (U+001C to U+001F) as whitespace; Unicode does not.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in range(sys.maxunicode)
    if chr(code_point).isspace() and not 28 <= code_point <= 31
)


def evaluate(spark, expression, inputs, schema="x string"):
    """Evaluate a column expression and return a dict mapping each input to its result."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return dict(
        zip(
            inputs,
            [
                row[0]
                for row in spark.createDataFrame(rows, schema)
                .select(expression)
                .collect()
            ],
        )
    )


def test_trim_removes_only_unicode_whitespace(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    trimmed = evaluate(spark, trim_whitespace("x"), characters)
    assert {
        character for character in characters if trimmed[character] != character
    } == set(WHITE_SPACE)


def test_trim_handles_very_long_inner_whitespace(spark):
    text = f"é{' ' * 1_000_000}é"
    assert evaluate(spark, trim_whitespace("x"), [f"{text}\t"]) == {f"{text}\t": text}


def test_trim_preserves_inner_whitespace_and_null(spark):
    expected = {
        f"{WHITE_SPACE}a \t b{WHITE_SPACE}": "a \t b",
        WHITE_SPACE: "",
        "": "",
        None: None,
        "à ": "à",
        "\x00a": "\x00a",
    }
    assert evaluate(spark, trim_whitespace("x"), expected) == expected


def test_trim_matches_python_strip(spark):
    rng = random.Random(0)
    texts = {
        "".join(
            rng.choices(WHITE_SPACE + "    ab!é酒\N{TUMBLER GLASS}", k=rng.randrange(6))
        )
        for _ in range(3000)
    }
    assert evaluate(spark, trim_whitespace("x"), list(texts)) == {
        text: text.strip(WHITE_SPACE) for text in texts
    }


def test_normalize_size_loose(spark):
    expected = {
        "1.75 L": "1750ml",
        f"1.5{NO_BREAK_SPACE}l": "1500ml",
        ".5L": "500ml",
        "500.mL": "500ml",
        "050mL": "50ml",
        "0L": "0ml",
        "62.5mL": "62ml",
        "187.5mL": "188ml",
        "0.0625L": "62ml",
        "1.0015L": "1002ml",
        "20L": "20000ml",
        "100000000000000000 L": "100000000000000000000ml",
        "62.5000000000000000001ml": "63ml",
        "62.4999999999999999999999ml": "62ml",
        f"{'9' * 60}.5ml": f"1{'0' * 60}ml",
        "LITRES": "1000ml",
        "3 Liters": "3 liters",
        "750mL  2 Pk": "750ml  2 pk",
        "5cL": "5cl",
        "1.2.3L": "1.2.3l",
        "-1L": "-1l",
        "1e3ml": "1e3ml",
        ".l": ".l",
        "": None,
        None: None,
    }
    assert evaluate(spark, normalize_size_loose(), expected, "size string") == expected


def test_normalize_size_strict(spark):
    expected = {
        "1.75 L": "1750ml",
        "0.0625L": "62ml",
        "187.50 ml": "187.5ml",
        "375.0mL": "375ml",
        "050mL": "50ml",
        "0.00ml": "0ml",
        "7 5 0 m l": "750ml",
        "12345678ml": "12345678ml",
        "187.1234567ml": "187.123ml",
        "187.5625ml": "187.562ml",
        "2050.055ml": "2050.06ml",
        "2550.905ml": "2550.9ml",
        "999.9999ml": "1000ml",
        "0.001234567ml": "0.00123457ml",
        "100000000000000000 L": "100000000000000000000ml",
        "0.0625000000000000000000001L": "63ml",
        "99999950.5ml": "100000000ml",
        "1234567.5ml": "1234570ml",
        f"0.{'0' * 400}1234565ml": f"0.{'0' * 400}123456ml",
        "Liter": "liter",
        ".5L": ".5l",
        "500.mL": "500.ml",
        "750mL 2 Pk": "750ml2pk",
        f"1{NO_BREAK_SPACE}L": f"1{NO_BREAK_SPACE}l",
        "": None,
    }
    assert evaluate(spark, normalize_size_strict(), expected, "size string") == expected


def test_loose_strict_and_complete_product_keys(spark):
    expected = {
        (7, "Old  Tom's Weiß-Gin", "1.75L"): [
            "7|old tom s wei gin|1750ml",
            "7|OLD TOM'S WEISS-GIN|1750ml",
            "7|old tom s wei gin|1750ml",
        ],
        (7, "酒!", "Liter"): [
            "7|__MISSING_DESCRIPTION__|1000ml",
            "7|酒!|liter",
            "7||1000ml",
        ],
        (7, "", "x"): [
            "7|__MISSING_DESCRIPTION__|x",
            "7|__MISSING_DESCRIPTION__|x",
            "7||x",
        ],
        (7, None, "x"): [
            "7|__MISSING_DESCRIPTION__|x",
            "7|__MISSING_DESCRIPTION__|x",
            None,
        ],
        (7, "a", ""): ["7|a|__MISSING_SIZE__", "7|A|__MISSING_SIZE__", None],
        (None, "a", "x"): ["__MISSING_BRAND__|a|x", "__MISSING_BRAND__|A|x", None],
    }
    keys = F.array(loose_product_key(), strict_product_key(), complete_product_key())
    assert evaluate(spark, keys, expected, PRODUCT_SCHEMA) == expected


def test_product_key_does_not_truncate_description(spark):
    keys = evaluate(
        spark,
        loose_product_key(),
        [(1, "a " * 5000 + suffix, "x") for suffix in "bc"],
        PRODUCT_SCHEMA,
    )
    assert len(set(keys.values())) == 2


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "bigint",
            {
                "12.0": 12,
                "007": 7,
                f" +3{NO_BREAK_SPACE}": 3,
                "-4.": -4,
                ".0": 0,
                "0" * 50 + "1": 1,
                str(-(2**63)): -(2**63),
            },
            [
                "1.5",
                "1,204",
                "1e3",
                "two",
                "",
                " ",
                ".",
                "-",
                str(2**63),
                "9" * 50,
                "١٢",
            ],
        ),
        (
            "decimal(12,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                ".5": Decimal("0.5"),
                "1.00" + "4" + "9" * 60: Decimal(1),
            },
            ["$14.99", "1,204.50", "1e2", "NaN", "9999999999.995", "9" * 50],
        ),
        (
            "date",
            {" 2024-02-29 ": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-3", "0000-01-01", "2024-02-29 10:00:00", "2024"],
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10": datetime(2024, 3, 10),
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            },
            ["2024-03-10 24:00:00", "2024-03-10T02:30:00", "2024-03-10 02:30"],
        ),
    ],
)
def test_parse_strictly(spark, kind, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert evaluate(spark, parse_strictly(F.col("x"), kind), expected) == expected


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "bigint",
            {"12": 12, "12.0": 12, f"{NO_BREAK_SPACE}5": 5, "1.5": None, "x": None},
        ),
        ("decimal(12,2)", {"1.005": Decimal("1.01"), "1e2": Decimal(100), "$1": None}),
        (
            "date",
            {
                "2024-01-02 00:00:00": date(2024, 1, 2),
                "1/2/2024": date(2024, 1, 2),
                "2024": None,
                "2/30/2024": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2024-01-02T03:04:05.6": datetime(2024, 1, 2, 3, 4, 5, 600_000),
                "0000-01-01": None,
            },
        ),
        (
            "date",
            {"2024-01-05 garbage": None, "2024-1-5 x": None, "2024-01-05T25:00": None},
        ),
        ("string", {" a ": " a "}),
    ],
)
def test_parse_exported(spark, kind, expected):
    assert evaluate(spark, parse_exported(F.col("x"), kind), expected) == expected


def test_split_csv_lines(spark):
    expected = {
        f"{BYTE_ORDER_MARK}a\r\n\r\nb\n\n \nc\rd": ["a", "b", " ", "c\rd"],
        "": [],
        "\n": [],
        None: None,
    }
    assert evaluate(spark, split_csv_lines(F.col("x")), expected) == expected


def test_detects_malformed_quoting(spark):
    expected = {
        'a,"b,""c""",""': True,
        ",": True,
        'a,"b': False,
        'a"b': False,
        '"a"b': False,
        '"a" ,b': False,
        '"""': False,
    }
    assert evaluate(spark, well_quoted(F.col("x")), expected) == expected


def test_cells_round_trip_through_csv_writer(spark):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a ,"é', k=rng.randrange(4)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(500)
    ]
    records.append(['x",' * 100_000, *["y"] * 20_000])

    def to_csv_line(cells):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(cells)
        return buffer.getvalue()

    expected = {
        to_csv_line(cells): [cell or None for cell in cells] for cells in records
    }
    parsed_cells = F.when(
        well_quoted(F.col("x")), F.transform(split_csv_cells(F.col("x")), cell_value)
    )
    assert evaluate(spark, parsed_cells, expected) == expected


def test_division_with_zero_and_negative_divisors(spark):
    ratios = F.array(
        safe_divide("a", "b"),
        divide_if_positive("a", "b"),
        divide_if_positive("a", "b", 0.0),
    )
    expected = {
        (1, 2): [0.5, 0.5, 0.5],
        (1, 0): [None, None, 0.0],
        (1, -2): [-0.5, None, 0.0],
    }
    assert evaluate(spark, ratios, expected, "a bigint, b bigint") == expected


def test_money_comparison_with_sub_cent_threshold(spark):
    threshold = Decimal("10.0012")
    expected = {Decimal("10.00"): [False, True], Decimal("10.01"): [True, False]}
    assert (
        evaluate(
            spark,
            F.array(at_least("x", threshold), at_most("x", threshold)),
            expected,
            f"x {MONEY_TYPE}",
        )
        == expected
    )
