"""Test that every job with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    run_reference_sql,
    settings,
    write_data_dir,
)
from touchledger.definitions import has_definition
from touchledger.jobs import JOBS

JOBS_WITH_SQL = [name for name in JOBS if has_definition(name)]
# Submitted first, so that the remaining jobs run concurrently with them.
SLOWEST_JOBS = ("incremental_roas_refresh", "keep_catalog_current")


@pytest.fixture(scope="module", params=["odd", "odd as if huge", "sample", "empty"])
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield an ``(actual, expected)`` future per selected job. Query planning dominates, so jobs run concurrently."""
    if request.param == "empty":
        data_dir = write_data_dir(tmp_path_factory.mktemp("empty"), {})
    else:
        data_dir = request.getfixturevalue(
            "sample_dir" if request.param == "sample" else "odd_dir"
        )

    def run_job_and_reference(name: str) -> tuple[pa.Table, pa.Table]:
        return JOBS[name](spark, data_dir).toArrow(), run_reference_sql(data_dir, name)

    cases = [
        test.callspec.params
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    selected_jobs = [
        case["name"] for case in cases if case["outcomes"] == request.param
    ]
    selected_jobs.sort(key=lambda name: name not in SLOWEST_JOBS)
    with settings(
        spark, LARGE_SCALE_CONF if request.param.endswith("huge") else {}
    ), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job_and_reference, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, name):
    assert_same_rows(*outcomes[name].result())


@pytest.mark.parametrize(
    "other",
    [
        {"name": ["a", ""], "cents": [1.0, 0.0]},
        {"name": ["a", None], "cents": [1.0, None]},
        {"name": ["a", None], "cents": [1.0, 0.000001]},
        {"name": ["a", None], "cents": [1, 0]},
        {"name": ["a", None, None], "cents": [1.0, 0.0, 0.0]},
    ],
)
def test_assert_same_rows_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"name": [None, "a"], "cents": [0.0, 1.0]}), pa.table(other)
        )
