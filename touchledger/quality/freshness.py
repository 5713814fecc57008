"""Source freshness checks for the raw event log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from touchledger.functions.clock import hours_between, timestamp
from touchledger.models.lineage import Models, ModelSource
from touchledger.quality.schema_tests import ValidationError

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48
DEFAULT_CHECK_TIMES = (
    "2025-03-03 12:00:00",
    "2025-03-04 12:00:00",
    "2025-03-05 12:00:00",
)


def freshness_status(age_hours: Column) -> Column:
    """Classify data age as 'pass', 'warn' or 'error'. A null age is an error."""
    status_expr = when(age_hours <= WARN_AFTER_HOURS, "pass")
    return status_expr.when(age_hours <= ERROR_AFTER_HOURS, "warn").otherwise("error")


def check_source_freshness(
    spark: SparkSession,
    source: ModelSource,
    as_of: Sequence[datetime | str] = DEFAULT_CHECK_TIMES,
    strict: bool = False,
) -> DataFrame:
    """Return the freshness status of the raw event log at each ``as_of`` time.

    All raw rows are considered, including those dropped in staging. Check times are explicit for reproducibility.
    If ``strict`` is set, an 'error' status raises :class:`ValidationError`.
    """
    latest_event_df = (
        Models.of(spark, source)
        .raw("raw_events")
        .selectExpr("max(event_timestamp) AS latest_event")
    )
    checks_df = (
        latest_event_df.select(
            explode(array(*map(timestamp, as_of))).alias("as_of"), "latest_event"
        )
        .withColumn("age_hours", hours_between("latest_event", "as_of"))
        .withColumn("status", freshness_status(col("age_hours")))
    )
    if strict and (failed_check := checks_df.where("status = 'error'").first()):
        raise ValidationError(
            f"raw_events is stale as of {failed_check.as_of}: its latest event is {failed_check.latest_event}."
        )
    return checks_df
