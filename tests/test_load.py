"""Tests for raw CSV ingestion. All input lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import gzip
from datetime import date, datetime

import pytest

from tests.support import create_models, collect_sorted, settings, stopping_at_commit
from touchledger.plans.load import (
    load_all_csv_files,
    load_conversions_csv,
    read_new_deliveries,
)
from touchledger.sources.csv_lines import parse_lines, read_csv_folder
from touchledger.sources.schemas import AD_SPEND, CONVERSIONS
from touchledger.sources.tables import create_local_df
from touchledger.sources.warehouse import Warehouse

SPEND_LINES = {
    "2024-02-29, Email ,a\\,1.5,-7": (date(2024, 2, 29), " Email ", "a\\", 1.5, -7),
    ',"","say ""hi"", you",+.5e1,"2147483647"': (
        None,
        None,
        'say "hi", you',
        5.0,
        2147483647,
    ),
    ',5" disk,"""",,': (None, '5" disk', '"', None, None),
    ',"open,b,1,1': "broken_quoting",
    ',"a" ,b,1,1': "broken_quoting",
    ",a,b,1": "wrong_field_count",
    ",a,b,1,1,": "wrong_field_count",
    "2025-02-29,a,b,1,1": "unreadable_spend_date",
    "2025-2-1,a,b,1,1": "unreadable_spend_date",
    **{
        f",a,b,{text},1": "unreadable_spend_usd"
        for text in ("NaN", "1e999", "$5", '"1,5"', " 1", "1d")
    },
    **{
        f",a,b,1,{text}": "unreadable_impressions"
        for text in ("2147483648", "+1", "1.0", "٣")
    },
}
ORDER_LINES = {
    "u,tRUE,2025-03-09 02:30:00,": ("u", True, datetime(2025, 3, 9, 2, 30), None),
    "u,yes,,": "unreadable_converted",
    "user_id,converted,conversion_timestamp,order_value": "unreadable_converted",
    **{
        f"u,,2025-01-01{time},": "unreadable_conversion_timestamp"
        for time in (
            "",
            "T10:00:00",
            " 24:00:00",
            " 23:59:60",
            " 10:00:00.5",
            " 10:00:00Z",
        )
    },
}


def make_landing_lines(file_name: str, target: str, *records: str) -> list[tuple]:
    return [
        (file_name, line_no, target, text)
        for line_no, text in enumerate(("header", *records), 1)
    ]


@pytest.mark.parametrize(
    ("schema", "expected"), [(AD_SPEND, SPEND_LINES), (CONVERSIONS, ORDER_LINES)]
)
def test_lines_are_parsed_strictly_or_rejected_with_a_reason(spark, schema, expected):
    parsed = parse_lines(
        create_local_df(spark, zip(expected), "line_text string"), schema
    ).collect()
    assert {row.line_text: row.reason or row[1:-1] for row in parsed} == expected


def test_long_line_is_parsed_without_truncation(spark):
    line = ',a,"' + '"",' * 200_000 + '",1,1'
    assert (
        parse_lines(create_local_df(spark, [(line,)], "line_text string"), AD_SPEND)
        .first()
        .campaign
        == '",' * 200_000
    )


def test_file_loads_are_idempotent_and_atomic(spark, tmp_path):
    def load(*lines: tuple):
        warehouse = Warehouse(spark, str(tmp_path), prefix="reloaded_")
        return load_all_csv_files(
            spark, create_models(spark, landing_lines=lines), warehouse
        )

    monday_lines = make_landing_lines(
        "mon.csv", "conversions", "a,False,,", "a,False,,", "", "torn"
    ) + make_landing_lines("nil.csv", "ad_spend")
    tuesday_lines = make_landing_lines(
        "tue.csv", "conversions", "b,False,,"
    ) + make_landing_lines("stray.csv", "invoices", "x")
    load(*monday_lines, *monday_lines)
    with stopping_at_commit(2):
        load(*monday_lines, *tuesday_lines)
    assert spark.table("reloaded_raw.conversions").count() == 2
    load(*monday_lines, *tuesday_lines)
    files_df = load(*tuesday_lines)

    assert collect_sorted(
        files_df, "file_name", "data_lines", "loaded_rows", "rejected_lines"
    ) == [
        ("mon.csv", 3, 2, 1),
        ("nil.csv", 0, 0, 0),
        ("tue.csv", 1, 1, 0),
    ]
    assert collect_sorted(
        spark.table("reloaded_raw.conversions"), "user_id", "load_no"
    ) == [("a", 1), ("a", 1), ("b", 2)]
    rejected_df = spark.table("reloaded_raw.rejected_lines")
    assert collect_sorted(rejected_df, "file_name", "line_no", "reason") == [
        ("mon.csv", 5, "wrong_field_count")
    ]


def test_tables_can_be_loaded_one_at_a_time(spark):
    lines = make_landing_lines(
        "a.csv", "conversions", "a,False,,"
    ) + make_landing_lines("a.csv", "ad_spend", ",email,,1,1")
    models = create_models(spark, landing_lines=lines)
    warehouse = Warehouse(spark)
    load_conversions_csv(spark, models, warehouse)
    files_df = load_all_csv_files(spark, models, warehouse)
    assert collect_sorted(files_df, "target", "loaded_rows") == [
        ("ad_spend", 1),
        ("conversions", 1),
    ]


@pytest.mark.usefixtures("either_size")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    records = [f"usér {i},False,," if i % 50 else "" for i in range(400)]
    (tmp_path / "conversions").mkdir()
    (tmp_path / "conversions" / "a +b.csv").write_text(
        "\r\n".join(["header", *records]), encoding="utf-8"
    )
    (tmp_path / "conversions" / "c.csv.gz").write_bytes(
        gzip.compress(b"header\nc,False,,\n")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = sorted(read_csv_folder(spark, str(tmp_path)).collect())
    assert lines == make_landing_lines(
        "a +b.csv", "conversions", *records
    ) + make_landing_lines("c.csv.gz", "conversions", "c,False,,")


def test_loaded_files_are_not_opened_again(spark, tmp_path):
    def load() -> list[tuple]:
        loaded_df = load_conversions_csv(
            spark, read_new_deliveries(spark, str(tmp_path), warehouse), warehouse
        )
        return collect_sorted(loaded_df, "user_id")

    warehouse = Warehouse(spark)
    landing_dir = tmp_path / "conversions"
    landing_dir.mkdir()
    (landing_dir / "day 1.csv.gz").write_bytes(gzip.compress(b"header\na,False,,\n"))
    assert load() == [("a",)]
    (landing_dir / "day 1.csv.gz").write_bytes(b"would fail the job if it were read")
    assert load() == [("a",)]
    (landing_dir / "day 2.csv").write_text("header\nb,False,,\n")
    assert load() == [("a",), ("b",)]
