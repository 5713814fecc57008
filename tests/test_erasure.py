"""Test that deleted users are erased from all tables and files the run may remove, and residual files are reported."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    create_models,
    order,
    collect_sorted,
    stopping_at_commit,
    make_touch,
)
from touchledger.plans.build import MODEL_LAYERS
from touchledger.plans.erasure import erase_deleted_users, erase_users
from touchledger.plans.feeds import build_corrected_models
from touchledger.plans.refresh import incremental_roas_refresh
from touchledger.quality.schema_tests import ValidationError
from touchledger.sources.tables import create_local_df
from touchledger.sources.warehouse import Warehouse

RETAINED_USERS = ("calm", "GONE", "back", None)
CHANGES = [
    (1, timestamp_at(21), True, "gone", None, None, None),
    (2, timestamp_at(21), True, "unknown", None, None, None),
    (4, timestamp_at(21), True, "back", None, None, None),
    (3, timestamp_at(22), False, *order("back", timestamp_at(22))),
]


def create_models_for_users(spark, users, **feeds):
    raw_tables = {
        "raw_events": [
            make_touch(user, timestamp_at(0), campaign="sale") for user in users
        ],
        "conversions": [order(user, timestamp_at(9)) for user in users],
        "ad_spend": [(day(0), "email", "sale", 10.0, 100)],
    }
    return create_models(spark, **raw_tables, **feeds)


def get_files_by_user(root_dir):
    """Map each user ID to the Parquet files under ``root_dir`` that contain it."""
    files_by_user = {}
    for file in Path(root_dir).rglob("*.parquet"):
        for user in pq.ParquetFile(file).read().to_pydict().get("user_id", ()):
            files_by_user.setdefault(user, set()).add(f"file:{file}")
    return files_by_user


@pytest.mark.usefixtures("either_size")
def test_erases_user_from_all_tables_and_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), prefix=f"{tmp_path.name}_")
    inputs = create_models_for_users(
        spark, (*RETAINED_USERS, "gone", "gone"), conversion_changes=CHANGES
    )
    summary_df = erase_deleted_users(spark, inputs, warehouse, strict=True)
    assert ("raw_events", 6, 4) in collect_sorted(
        summary_df, "relation_name", "rows_before", "rows_after"
    )
    expected_models = create_models_for_users(spark, RETAINED_USERS)
    for name, layer in MODEL_LAYERS.items():
        assert_same_rows(warehouse.table(layer, name), expected_models[name])
    assert set(get_files_by_user(tmp_path)) == set(RETAINED_USERS)

    reopened_warehouse = Warehouse(spark, str(tmp_path), prefix=warehouse.prefix)
    erase_deleted_users(spark, inputs, reopened_warehouse, strict=True)
    assert reopened_warehouse.store.commits == warehouse.store.commits


def test_restart_erases_user_and_reports_residual_files_from_previous_run(
    spark, tmp_path
):
    inputs = create_models_for_users(
        spark, ("calm", "gone"), conversion_changes=CHANGES
    )
    with stopping_at_commit(5):
        erase_deleted_users(
            spark, inputs, Warehouse(spark, str(tmp_path), prefix="stopped_")
        )
    assert collect_sorted(spark.table("stopped_raw.raw_events"), "user_id") == [
        ("calm",),
        ("gone",),
    ]
    previous_files = set(tmp_path.rglob("*.parquet"))

    reopened_warehouse = Warehouse(spark, str(tmp_path), prefix="stopped_")
    with pytest.raises(ValidationError, match="may still hold erased rows"):
        erase_deleted_users(spark, inputs, reopened_warehouse, strict=True)
    assert collect_sorted(spark.table("stopped_raw.raw_events"), "user_id") == [
        ("calm",)
    ]
    residual_paths = tuple(
        erase_users(
            reopened_warehouse, create_local_df(spark, [("gone",)], "user_id string")
        )
    )
    assert all(
        file.startswith(residual_paths) for file in get_files_by_user(tmp_path)["gone"]
    )
    assert previous_files <= set(tmp_path.rglob("*.parquet"))


def test_erasure_reports_other_jobs_tables_and_refresh_still_works(spark):
    warehouse = Warehouse(spark)
    incremental_roas_refresh(
        spark,
        create_models_for_users(spark, ("calm", "gone", None)),
        warehouse=warehouse,
    )
    users_df = create_local_df(spark, [("gone",), (None,)], "user_id string")
    with warehouse.store.transaction():
        visits_part = warehouse.store.append("visits", users_df).part
    assert erase_users(warehouse, users_df) == [
        f"{warehouse.store.path}/{visits_part.folder}"
    ]
    new_inputs = create_models_for_users(
        spark,
        ("calm",),
        event_feed=[
            (1, timestamp_at(20), *make_touch("calm", timestamp_at(5), campaign="sale"))
        ],
    )
    assert_same_rows(
        incremental_roas_refresh(spark, new_inputs, warehouse=warehouse),
        build_corrected_models(spark, new_inputs).report,
    )
    assert collect_sorted(warehouse.table("raw", "raw_events"), "user_id") == [
        (None,),
        ("calm",),
        ("calm",),
    ]
