"""Staging models that cast, clean and filter raw rows for attribution, without aggregating or deduplicating.

Each model is declared once as SQL expressions and is used both as a DataFrame transformation (batch or streaming) and
as a catalog view definition.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from touchledger.functions.money import rounded_ratio_sql
from touchledger.functions.names import normalise_name_sql

KEPT = "kept"


@dataclass(frozen=True)
class StagingModel:
    """Column expressions and validation rules for one raw table. Rules are keyed by their drop reason."""

    name: str
    source: str
    description: str
    columns: Mapping[str, str]
    requirements: Mapping[str, str]

    @property
    def _selection(self) -> list[str]:
        return [f"{expression} AS {name}" for name, expression in self.columns.items()]

    @property
    def _condition(self) -> str:
        return " AND ".join(f"({rule})" for rule in self.requirements.values())

    def stage(self, raw: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Filter to valid rows and select the raw ``passthrough_cols`` followed by the staged columns."""
        return raw.where(self._condition).selectExpr(
            *passthrough_cols, *self._selection
        )

    def view_text(self, source_table: str) -> str:
        """Return the model as a SELECT statement over a catalog table."""
        return f"SELECT {', '.join(self._selection)} FROM {source_table} WHERE {self._condition}"

    def outcome(self) -> Column:
        """Return a column with each raw row's first drop reason, or 'kept' if it passes every rule."""
        when_clauses = " ".join(
            f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
            for reason, rule in self.requirements.items()
        )
        return expr(f"CASE {when_clauses} ELSE '{KEPT}' END")

    def dropped(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows that fail validation, with a ``reason`` column."""
        return raw.withColumn("reason", self.outcome()).where(f"reason <> '{KEPT}'")


EVENTS = StagingModel(
    name="stg_raw_events",
    source="raw_events",
    description="Touches that have both ids and a time, with tidy names and their date, hour and weekday",
    columns={
        "session_id": "session_id",
        "user_id": "user_id",
        "event_timestamp": "event_timestamp::timestamp_ntz",
        "channel": normalise_name_sql("channel"),
        "campaign": normalise_name_sql("campaign"),
        "device": normalise_name_sql("device"),
        "page_visited": "trim(page_visited)",
        "session_duration_seconds": "bigint(session_duration_seconds)",
        "event_date": "date(event_timestamp)",
        "event_hour": "hour(event_timestamp::timestamp_ntz)",
        "event_dow": "dayofweek(date(event_timestamp))",
    },
    requirements={
        "null_session_id": "session_id IS NOT NULL",
        "null_user_id": "user_id IS NOT NULL",
        "null_timestamp": "event_timestamp IS NOT NULL",
    },
)

CONVERSIONS = StagingModel(
    name="stg_conversions",
    source="conversions",
    description="Completed orders that have a time and a value",
    columns={
        "user_id": "user_id",
        "conversion_timestamp": "conversion_timestamp::timestamp_ntz",
        "conversion_date": "date(conversion_timestamp)",
        "order_value": "double(order_value)",
    },
    requirements={
        "not_converted": "converted",
        "null_timestamp": "conversion_timestamp IS NOT NULL",
        "null_order_value": "order_value IS NOT NULL",
    },
)

SPEND = StagingModel(
    name="stg_ad_spend",
    source="ad_spend",
    description="Billed spend rows above zero, with tidy names and their cost per thousand impressions",
    columns={
        "spend_date": "date(spend_date)",
        "channel": normalise_name_sql("channel"),
        "campaign": normalise_name_sql("campaign"),
        "spend_usd": "double(spend_usd)",
        "impressions": "bigint(impressions)",
        "cpm": rounded_ratio_sql("double(spend_usd)", "impressions", per=1000),
    },
    requirements={
        "null_spend": "spend_usd IS NOT NULL",
        "zero_spend": "spend_usd <> 0",
        "negative_spend": "spend_usd > 0",
    },
)

STAGING_MODELS = (EVENTS, CONVERSIONS, SPEND)
