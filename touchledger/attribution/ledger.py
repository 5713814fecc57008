"""Touch-level intermediate results between staging and the revenue mart, for tracing a metric to its source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import (
    aliased_columns,
    string_literals_sql,
    stack_rows,
)
from touchledger.functions.money import cents_sum
from touchledger.functions.weights import (
    ATTRIBUTION_MODELS,
    REVENUE_COLUMNS,
    WEIGHT_COLUMNS,
)
from touchledger.models.credit import revenue_sum_exprs
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import CAMPAIGN_KEY
from touchledger.models.touchpoints import flag_events

# The five models, plus a misspelt name and an unknown name to show how invalid names are handled.
DEFAULT_MODEL_NAMES = (*ATTRIBUTION_MODELS, "Linear", "data_driven")


def events_with_conversion_flag(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Flag every staged event with each order that it precedes, keeping events from non-buyers."""
    models = Models.of(spark, source)
    events = models.events.select(
        "session_id", "user_id", "event_timestamp", *CAMPAIGN_KEY
    )
    return flag_events(events, models.conversions, models.heavy_users)


def touchpoint_weights(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return the five model weights and the raw time-decay weight for each touch in a buyer's journey."""
    touches = Models.of(spark, source).credited.rows()
    return touches.select(
        "user_id",
        "touchpoint_position",
        "session_id",
        "order_value",
        "total_touchpoints",
        "weight_first_touch",
        "weight_last_touch",
        "weight_linear",
        "weight_time_decay_raw",
        "weight_time_decay",
        "weight_u_shaped",
    )


def attributed_touchpoints(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return the ledger that feeds the marts: revenue per touch under all five models, rounded to cents."""
    touch_columns = (
        "user_id",
        "touchpoint_position",
        "session_id",
        "event_date",
        "conversion_date",
        *CAMPAIGN_KEY,
    )
    return (
        Models.of(spark, source)
        .credited.rows()
        .select(*touch_columns, "order_value", *REVENUE_COLUMNS)
    )


def attribution_by_model_name(
    spark: SparkSession,
    source: ModelSource,
    model_names: Sequence[str] = DEFAULT_MODEL_NAMES,
) -> DataFrame:
    """Return one attribution row per campaign and requested model. Names without an exact match get null credit."""

    def build_model_exprs(model: str) -> dict[str, str]:
        revenue, weight = (
            (f"revenue_{model}", f"weight_{model}")
            if model in ATTRIBUTION_MODELS
            else ("double(NULL)",) * 2
        )
        return {
            "model": string_literals_sql(model),
            "revenue": revenue,
            "credited_conversions": weight,
        }

    agg_exprs = aliased_columns(
        touches="sum(touches)",
        **revenue_sum_exprs(),
        **{weight: f"sum({weight})" for weight in WEIGHT_COLUMNS},
    )
    campaigns = (
        Models.of(spark, source).ledger().rows().groupBy(*CAMPAIGN_KEY).agg(*agg_exprs)
    )
    by_model = campaigns.select(
        "*", stack_rows(map(build_model_exprs, dict.fromkeys(model_names)))
    )
    return by_model.select(
        "model", *CAMPAIGN_KEY, "touches", "revenue", "credited_conversions"
    )


def revenue_by_conversion_date(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Aggregate revenue by conversion date, as finance does, with the portion attributed to prior months' touches."""
    group_keys = ("conversion_date", *CAMPAIGN_KEY)
    prior_month_revenue = cents_sum(
        "if(event_date < trunc(conversion_date, 'month'), revenue_linear, 0)"
    )
    buyers = (
        Models.of(spark, source)
        .ledger()
        .aggregated(
            *group_keys, **revenue_sum_exprs(), prior_month_linear=prior_month_revenue
        )
    )
    agg_exprs = aliased_columns(
        converted_users="count(*)",
        **revenue_sum_exprs(),
        prior_month_linear=cents_sum("prior_month_linear"),
    )
    return buyers.groupBy(*group_keys).agg(*agg_exprs)
