"""Tests that export records are never silently dropped or truncated. All files are synthetic, most deliberately malformed."""

import random
import re

import pytest

from tests.made_up import csv_text, make_row, write_exports
from tillwright.sources import csv_structure
from tillwright.sources.csv_structure import CsvStructure, scan_structure
from tillwright.sources.datasets import SALES
from tillwright.sources.tables import read_table

HUNDRED_SALES_CSV = csv_text(
    SALES, [make_row(SALES, brand=brand) for brand in range(100)]
)


def make_padded_csv(dataset, rows):
    header, _, records = csv_text(dataset, rows).partition("\n")
    return f" {header.replace(',', ' , ')} \n{records}"


def test_counts_records_across_input_splits(spark, tmp_path, with_settings):
    with_settings({"spark.sql.files.maxPartitionBytes": "900"})
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(['"', ",", "\n", "a" * 40], k=rng.randrange(30)))
        for _ in range(100)
    ]
    write_exports(
        tmp_path,
        {SALES: [make_row(SALES, description=text, size=text[::-1]) for text in texts]},
    )
    multiline_count = sum("\n" in text for text in texts)
    assert scan_structure(spark, f"{tmp_path}/sales.csv", 14) == CsvStructure(
        0, 100, multiline_count, 0, 0, 0
    )
    assert scan_structure(spark, f"{tmp_path}/sales.csv", 13).long_records == 1 + len(
        texts
    )


def test_reassembles_multiline_records_without_shuffling_text(
    spark, tmp_path, monkeypatch, capsys
):
    original_count = csv_structure._count

    def explain_and_count(records_df, header_cells):
        records_df.explain("formatted")
        return original_count(records_df, header_cells)

    monkeypatch.setattr(csv_structure, "_count", explain_and_count)
    records = [
        "a,b",
        "1,2",
        "1,2",
        " ",
        " ",
        "1,2,3",
        "1,2,3",
        '"x\ry",1',
        '"x\n1,2,3\n \n\ny",1',
        '"x\ny",1,"z\n"',
    ]
    for file_name in ("first.csv", "second.csv"):
        (tmp_path / file_name).write_text("\n".join(records), newline="")
    assert scan_structure(spark, str(tmp_path), 2) == CsvStructure(0, 14, 4, 2, 6, 4)
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not re.search(
        r"\b(line|value)#", " ".join(exchange_inputs)
    )
