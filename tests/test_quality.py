"""Tests for schema validation, source freshness, audits and column profiling."""

from __future__ import annotations

import pytest

from tests.support import (
    timestamp_at,
    day,
    create_models,
    order,
    collect_sorted,
    make_touch,
)
from touchledger.quality.audits import (
    campaign_name_repairs,
    revenue_reconciliation,
    staging_drop_audit,
)
from touchledger.quality.freshness import check_source_freshness
from touchledger.quality.profile import profile_model_columns
from touchledger.quality.schema_tests import (
    Unique,
    ValidationError,
    run_schema_tests,
    validate,
)
from touchledger.sources.warehouse import Warehouse

CLEAN_TABLES = {
    "raw_events": [
        make_touch("u", timestamp_at(0)),
        make_touch("u", timestamp_at(1), campaign=None),
    ],
    "conversions": [order("u", timestamp_at(1))],
    "ad_spend": [(day(0), "email", "spring", 10.0, 100)],
}


def test_clean_data_passes_all_schema_tests(spark):
    assert (
        collect_sorted(
            run_schema_tests(spark, create_models(spark, **CLEAN_TABLES), strict=True),
            "passed",
        )
        == [(True,)] * 16
    )


def test_schema_tests_report_every_failure_type_without_stopping_early(spark):
    models = create_models(
        spark,
        raw_events=[
            make_touch("u", timestamp_at(0), "pigeon"),
            make_touch("u", timestamp_at(1), "pigeon"),
        ],
        conversions=[order("stranger", timestamp_at(1))] * 3,
        ad_spend=[(None, "email", "spring", 10.0, 100)],
    )
    warehouse = Warehouse(spark)
    with pytest.raises(ValidationError, match="unique on stg_conversions.user_id"):
        run_schema_tests(spark, models, warehouse, strict=True)
    failures_df = warehouse.table("audit", "test_results").where("NOT passed")
    assert collect_sorted(failures_df, "test_name", "column_name", "failures") == [
        ("accepted_values", "channel", 1),
        ("not_null", "report_date", 1),
        ("not_null", "spend_date", 1),
        ("relationships", "user_id", 3),
        ("unique", "user_id", 1),
    ]


def test_validate_accepts_custom_schema_tests(spark):
    assert not validate(
        create_models(spark, **CLEAN_TABLES),
        [Unique("int_user_touchpoints", "user_id")],
    ).passed


def test_freshness_status_changes_just_after_each_threshold(spark):
    check_times = [
        timestamp_at(0),
        timestamp_at(2),
        timestamp_at(2, seconds=1),
        timestamp_at(3),
        timestamp_at(3, seconds=1),
    ]
    freshness_df = check_source_freshness(
        spark, create_models(spark, **CLEAN_TABLES), check_times
    )
    assert collect_sorted(freshness_df, "as_of", "status") == list(
        zip(check_times, ["pass", "pass", "warn", "warn", "error"])
    )


def test_source_with_only_null_timestamps_is_stale(spark):
    with pytest.raises(ValidationError, match="stale"):
        check_source_freshness(
            spark,
            create_models(spark, raw_events=[make_touch("u", None)]),
            [timestamp_at(0)],
            strict=True,
        )


def test_drop_audit_records_rows_with_first_matching_reason(spark):
    warehouse = Warehouse(spark)
    orders = [
        order("kept", timestamp_at(0)),
        ("unsure", None, None, None),
        order("timeless", None, None),
    ]
    staging_drop_audit(spark, create_models(spark, conversions=orders), warehouse)
    dropped_df = warehouse.table("audit", "dropped_conversions")
    assert collect_sorted(dropped_df, "user_id", "reason") == [
        ("timeless", "null_timestamp"),
        ("unsure", "not_converted"),
    ]


def test_reconciliation_reports_gaps_from_unmatched_orders_and_short_journeys(spark):
    models = create_models(
        spark,
        raw_events=CLEAN_TABLES["raw_events"],
        conversions=[order("u", timestamp_at(1)), order("v", timestamp_at(1), 30.0)],
    )
    reconciliation_df = revenue_reconciliation(spark, models).where(
        "model = 'u_shaped'"
    )
    assert reconciliation_df.collect() == [("u_shaped", 130.0, 100.0, 80.0, 80.0, 1)]


def test_repairs_only_misspelled_campaign_names(spark):
    touches = [
        make_touch("u", timestamp_at(0), campaign=name)
        for name in ("big sale\t", "big-sale", "other", "--", None)
    ]
    spend_rows = [
        (day(0), "email", name, amount, 1)
        for name, amount in (("big_sale", 9.0), ("big-sale", 1.0), ("", 1.0))
    ]
    repairs_df = campaign_name_repairs(
        spark, create_models(spark, raw_events=touches, ad_spend=spend_rows)
    )
    assert repairs_df.collect() == [
        ("email", "big sale\t", 1, "email", "big_sale", 9.0)
    ]


def test_profile_covers_every_published_column(spark):
    profile = profile_model_columns(
        spark, create_models(spark, **{**CLEAN_TABLES, "ad_spend": []})
    ).collect()
    column_stats = {
        (row.model, row.column_name): (row.data_type, *row[4:]) for row in profile
    }
    assert len(column_stats) == 11 + 4 + 6 + 17 + 9 + 18
    assert column_stats["stg_raw_events", "campaign"] == (
        "string",
        2,
        1,
        1,
        "spring",
        "spring",
    )
    assert column_stats["mart_roas_by_channel", "report_date"] == (
        "date",
        2,
        0,
        2,
        "2025-01-27",
        "2025-01-28",
    )
    assert column_stats["stg_ad_spend", "cpm"] == ("double", 0, 0, 0, None, None)
