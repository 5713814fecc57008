"""Explicit schemas for all input tables. Schema inference is never used, and every column is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


RAW_EVENTS = StructType(
    _fields(
        session_id=StringType(),
        user_id=StringType(),
        event_timestamp=TimestampNTZType(),
        channel=StringType(),
        campaign=StringType(),
        device=StringType(),
        page_visited=StringType(),
        session_duration_seconds=IntegerType(),
    )
)
CONVERSIONS = StructType(
    _fields(
        user_id=StringType(),
        converted=BooleanType(),
        conversion_timestamp=TimestampNTZType(),
        order_value=DoubleType(),
    )
)
AD_SPEND = StructType(
    _fields(
        spend_date=DateType(),
        channel=StringType(),
        campaign=StringType(),
        spend_usd=DoubleType(),
        impressions=IntegerType(),
    )
)

LANDING_LINES = StructType(
    _fields(
        file_name=StringType(),
        line_no=LongType(),
        target=StringType(),
        line_text=StringType(),
    )
)
EVENT_FEED = StructType(
    _fields(message_id=LongType(), received_at=TimestampNTZType()) + RAW_EVENTS.fields
)
CONVERSION_CHANGES = StructType(
    _fields(
        change_id=LongType(), changed_at=TimestampNTZType(), is_deleted=BooleanType()
    )
    + CONVERSIONS.fields
)
SPEND_RESTATEMENTS = StructType(
    _fields(restatement_id=LongType(), reported_at=TimestampNTZType()) + AD_SPEND.fields
)
PAGE_STAGES = StructType(
    _fields(
        page_section=StringType(), funnel_stage=StringType(), stage_order=IntegerType()
    )
)
HOLDOUT_ASSIGNMENTS = StructType(
    _fields(
        assignment_id=LongType(),
        user_id=StringType(),
        channel=StringType(),
        campaign=StringType(),
        is_withheld=BooleanType(),
        assigned_at=TimestampNTZType(),
    )
)

RAW_TABLES = {
    "raw_events": RAW_EVENTS,
    "conversions": CONVERSIONS,
    "ad_spend": AD_SPEND,
}
TABLES = {
    **RAW_TABLES,
    "landing_lines": LANDING_LINES,
    "event_feed": EVENT_FEED,
    "conversion_changes": CONVERSION_CHANGES,
    "spend_restatements": SPEND_RESTATEMENTS,
    "page_stages": PAGE_STAGES,
    "holdout_assignments": HOLDOUT_ASSIGNMENTS,
}
