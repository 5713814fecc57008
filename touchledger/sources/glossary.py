"""Data dictionary for published columns. A column name has the same meaning in every table."""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType

from touchledger.functions.weights import HALF_LIFE_DAYS

_CREDIT_RULES = {
    "first_touch": "the opening touch takes the whole order",
    "last_touch": "the closing touch takes the whole order",
    "linear": "all touches share the order equally",
    "time_decay": f"a touch's share halves with every {HALF_LIFE_DAYS} days before the order",
    "u_shaped": "both ends take 40% and the touches between share 20%",
}

RAW_DESCRIPTIONS = {
    "raw_events": "Marketing touchpoints as tracking reported them",
    "conversions": "Whether, when and for how much each user ordered",
    "ad_spend": "Spend and impressions as the ad platforms billed them",
}

COLUMN_DESCRIPTIONS = {
    "session_id": "The visit in which the touch happened",
    "user_id": "The visitor's anonymous id, compared exactly",
    "event_timestamp": "When the visit began, without a time zone",
    "event_date": "The day of the touch",
    "event_hour": "The hour of the touch, from 0 to 23",
    "event_dow": "The weekday of the touch, from 1 for Sunday to 7 for Saturday",
    "channel": "The kind of marketing, such as paid_search or email",
    "campaign": "The campaign within the channel; null for traffic without one",
    "device": "The kind of device that the visitor used",
    "page_visited": "The address of the page, with its query string",
    "session_duration_seconds": "The length of the visit as it was reported",
    "converted": "Whether the user completed an order",
    "conversion_timestamp": "When the order was placed, without a time zone",
    "conversion_date": "The day of the order",
    "order_value": "The amount of the order in US dollars",
    "spend_date": "The day for which the ad platform billed",
    "spend_usd": "The billed amount in US dollars",
    "impressions": "How often the ads were shown",
    "cpm": "Spend per thousand impressions; null without impressions",
    "touchpoint_position": "The touch's place in its buyer's journey, from 1",
    "total_touchpoints": "The number of touches in the journey",
    "is_first_touch": "Whether the touch opened the journey",
    "is_last_touch": "Whether the touch closed the journey",
    "touchpoint_type": "first, middle or last; a lone touch is first",
    "report_date": "The day of the touches and of the spend",
    "converted_users": "Distinct buyers with a touch in the row; cannot be added up across rows",
    "total_spend": "Billed spend in US dollars",
    "total_impressions": "Billed impressions",
    "cpa_linear": "Spend per buyer with a touch in the row; null without buyers",
    **{
        f"revenue_{model}": f"Revenue credited when {rule}"
        for model, rule in _CREDIT_RULES.items()
    },
    **{
        f"roas_{model}": f"revenue_{model} per dollar of spend; null without spend"
        for model in _CREDIT_RULES
    },
}


def add_column_comments(schema: StructType) -> StructType:
    """Return the schema with column descriptions attached as comments, which the catalog shows to SQL users."""
    comments = {
        name: {"comment": description}
        for name, description in COLUMN_DESCRIPTIONS.items()
    }
    return StructType(
        [
            StructField(field.name, field.dataType, True, comments.get(field.name))
            for field in schema
        ]
    )
