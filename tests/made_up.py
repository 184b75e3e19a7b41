"""Synthetic rows and files for tests. All names, products and accounts are fictitious."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwright.sources.datasets import (
    ACCOUNTS,
    BEGIN_INVENTORY,
    END_INVENTORY,
    EXPORTS,
    INVOICES,
    PRICE_LIST,
    PURCHASES,
    SALES,
    UPLOADS,
)

ALL_DATASETS = (*EXPORTS, UPLOADS, ACCOUNTS)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Defaults that pass all validation checks, looked up by column name and then by data type.
DEFAULT_VALUES = {
    "inventory_id": "1_ELM_1",
    "city": "ELM",
    "description": "Gin",
    "size": "750mL",
    "vendor_name": "ACME",
    "start_date": date(2024, 1, 1),
    "end_date": date(2024, 12, 31),
    "dataset": "sales",
    "file_name": "sales.csv",
    "user_role": "vendor",
    "string": "1",
    "bigint": 1,
    "decimal(12,2)": Decimal("10.00"),
    "decimal(18,2)": Decimal("10.00"),
    "date": date(2024, 3, 10),
    "timestamp_ntz": datetime(2024, 3, 10, 2, 30),
}

# Edge-case values, with cardinality low enough that ties, duplicates and zero sums are common.
EDGE_CASE_VALUES = {
    "inventory_id": [
        "",
        " ",
        "a",
        " a\t",
        "A",
        f"b{NO_BREAK_SPACE}",
        "#c",
        *[f"id{number}" for number in range(40)],
    ],
    "store_number": [0, 1, 1, 2, 3, 4, 5, -1],
    "brand": [1, 1, 2, 3, -4],
    "vendor_number": list(range(12)),
    "po_number": list(range(30)),
    "city": ["", " ", "nan", "None", "NaN", "ELM", " ELM", "elm", "Überdorf"],
    "description": [
        *[
            "",
            " ",
            "?!",
            "Gin",
            "gin ",
            f"{IDEOGRAPHIC_SPACE}Gin",
            "Tom's  Gin",
            "TOM`S GIN",
            f"Tom's{NO_BREAK_SPACE}Gin",
        ],
        *[
            "Weiß",
            "WEISS",
            "酒",
            'A "B", C\\',
            "two\r\nlines",
            "a|b",
            "\N{TUMBLER GLASS}",
            "ｚ",
        ],
    ],
    "size": [
        "",
        " ",
        "750mL",
        "0.75 L",
        ".75l",
        "750.0 ML",
        "Liter",
        "1L",
        "62.5mL",
        "0.0635l",
        "750mL 2 Pk",
        "ml",
    ],
    "vendor_name": ["", " ", "UNKNOWN", "ACME", "ACME  ", "acme", "BOLT, INC."],
    "volume": ["", "750", " 750", "Unknown"],
    "classification": ["", "1", " 1", "2", "3"],
    "start_date": [*[date(2024, 1, 1)] * 5, date(2024, 1, 2)],
    "end_date": [*[date(2024, 12, 31)] * 5, date(2025, 1, 2)],
    "user_role": ["vendor", "vendor", "vendor", "owner", "Vendor", "vendor "],
    "string": ["", "x", " x "],
    "bigint": [0, 0, 1, 1, -1, 2, -2, 18, 19, 1174, 1876],
    "decimal(12,2)": [Decimal(text) for text in ("0", "0.01", "1", "1", "-1", "45.5")],
    "decimal(18,2)": [
        Decimal(text) for text in ("0", "0.01", "10", "10", "-10", "275.88", "275.89")
    ],
    "date": [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2024, 3, 10),
        date(2024, 12, 31),
        date(2025, 1, 1),
    ],
    "timestamp_ntz": [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 12, 31, 23, 59, 59, 123456),
        datetime(2024, 1, 1),
    ],
}
NON_NULLABLE_COLUMNS = (
    "line_no",
    "upload_id",
    "uploaded_at",
    "user_id",
    "username",
    "user_role",
)

# Deliberately corrupted cell values.
DIRTY_CELLS = [
    *[
        "",
        " ",
        "12.0",
        "007",
        " 5 ",
        "+3",
        "-0",
        "4.",
        "1.5",
        "0.005",
        "-0.005",
        "1,204.50",
        "$14.99",
        "1e3",
        "two",
    ],
    *[
        "9" * 24,
        "2024-02-30",
        "2024-2-3",
        "2024-02-29 ",
        "2024-02-29 23:59:59",
        "2024-02-29 24:00:00",
        'say "hi"',
    ],
]


def make_row(dataset, /, **overrides):
    """Build a row of valid defaults for the dataset and apply the given column overrides."""
    assert overrides.keys() <= set(dataset.columns)
    return {
        field.name: DEFAULT_VALUES.get(field.name, DEFAULT_VALUES[field.kind])
        for field in dataset.fields
    } | overrides


def make_arrow_table(dataset, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema([(field.name, ARROW_TYPES[field.kind]) for field in dataset.fields]),
    )


def make_df(spark, dataset, rows):
    return spark.createDataFrame(make_arrow_table(dataset, rows), dataset.schema)


def make_source(spark, tables):
    """Build DataFrames for all six exports. ``tables`` maps each dataset to per-row overrides for ``make_row``."""
    rows = {
        dataset: [
            make_row(dataset, **overrides) for overrides in tables.get(dataset, [])
        ]
        for dataset in EXPORTS
    }
    return {
        dataset.table: make_df(spark, dataset, rows[dataset]) for dataset in EXPORTS
    }


def write_tables(output_dir, tables):
    """Write one Parquet file per dataset. Datasets missing from ``tables`` are written with no rows."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for dataset in ALL_DATASETS:
        pq.write_table(
            make_arrow_table(dataset, tables.get(dataset, [])),
            Path(output_dir) / f"{dataset.table}.parquet",
        )
    return output_dir


def add_parquet_file(output_dir, dataset, rows):
    """Atomically add a Parquet part file to the dataset's directory."""
    table_dir = Path(output_dir) / f"{dataset.table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(dataset, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def csv_text(dataset, rows, headers=None, **dialect):
    header_to_column = {field.header: field.name for field in dataset.csv_fields}
    headers = headers or dataset.headers
    buffer = io.StringIO()
    records = [
        headers,
        *[
            [row.get(header_to_column.get(header)) for header in headers]
            for row in rows
        ],
    ]
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows(records)
    return buffer.getvalue()


def write_exports(output_dir, tables):
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for dataset, rows in tables.items():
        (Path(output_dir) / f"{dataset.export}.csv").write_text(csv_text(dataset, rows))
    return output_dir


def make_upload(upload_id, *sales, **overrides):
    uploaded_at = datetime(2025, 1, 1) + timedelta(hours=upload_id)
    return (
        make_row(
            UPLOADS,
            upload_id=upload_id,
            uploaded_at=uploaded_at,
            csv_text=csv_text(SALES, sales),
        )
        | overrides
    )


def make_edge_case_tables(seed, size=120):
    """Generate all eight tables from edge-case values, with many nulls and some duplicate rows."""
    rng = random.Random(seed)

    def random_row(dataset):
        return {
            field.name: (
                None
                if field.name not in NON_NULLABLE_COLUMNS and rng.random() < 0.07
                else rng.choice(
                    EDGE_CASE_VALUES.get(field.name, EDGE_CASE_VALUES[field.kind])
                )
            )
            for field in dataset.fields
        }

    def random_rows(dataset, count):
        base_rows = [random_row(dataset) for _ in range(count)]
        return base_rows + rng.sample(base_rows, count // 10)

    return {
        SALES: [*random_rows(SALES, 2 * size), dict.fromkeys(SALES.columns)],
        PURCHASES: random_rows(PURCHASES, size),
        INVOICES: random_rows(INVOICES, size // 4),
        BEGIN_INVENTORY: random_rows(BEGIN_INVENTORY, size),
        END_INVENTORY: random_rows(END_INVENTORY, size),
        PRICE_LIST: [
            entry | {"line_no": 500 - 3 * index}
            for index, entry in enumerate(random_rows(PRICE_LIST, 2 * size))
        ],
        UPLOADS: [make_edge_case_upload(rng, upload_id) for upload_id in range(size)],
        ACCOUNTS: [
            account | {"user_id": index}
            for index, account in enumerate(random_rows(ACCOUNTS, size // 4))
        ],
    }


def make_edge_case_upload(rng, upload_id):
    """Generate a random upload that is either valid or has defects seen in real uploads."""
    dataset = rng.choice([*[SALES] * 9, *EXPORTS])
    rows = [
        make_row(dataset) | {"sales_date": rng.choice(EDGE_CASE_VALUES["date"])}
        for _ in range(rng.randrange(6))
    ]
    for row in rows if rng.random() < 0.6 else ():
        row.update(
            {
                column: rng.choice(DIRTY_CELLS)
                for column in rng.sample(dataset.columns, 3)
            }
        )
    headers = rng.sample(dataset.headers, len(dataset.headers))
    headers = rng.choice(
        [
            *[headers] * 6,
            headers[2:],
            [*headers, "Till"],
            [*headers, headers[0]],
            ["", *headers],
        ]
    )
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_terminator = rng.choice(["\n", "\r\n", "\n\n"])
    text = csv_text(
        dataset, rows, headers, quoting=quoting, lineterminator=line_terminator
    )
    malformed_texts = [
        None,
        "",
        "\n",
        BYTE_ORDER_MARK + text,
        text + 'a,"b',
        text + 'a"b',
        text + "," * 30,
        text + "a,1",
        text + " ",
    ]
    return {
        "upload_id": upload_id,
        "uploaded_at": rng.choice(EDGE_CASE_VALUES["timestamp_ntz"]),
        "dataset": rng.choice([*[dataset.export] * 30, None, "", "Sales", "sales "]),
        "file_name": rng.choice(
            [
                *["a.csv", "A.CSV", "x/y/a.csv", " b.csv", "/.csv"] * 6,
                None,
                "",
                "a.txt",
                "a.csv\n",
            ]
        ),
        "csv_text": rng.choice([*[text] * 16, *malformed_texts]),
    }
