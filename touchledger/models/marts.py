"""The two reporting marts, both with one row per day, channel and campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchledger.functions.columns import Expression, aliased_columns
from touchledger.functions.money import money_sum, rounded_ratio
from touchledger.functions.weights import ATTRIBUTION_MODELS
from touchledger.models.credit import revenue_sum_exprs

CAMPAIGN_KEY = ("channel", "campaign")
HAS_CAMPAIGN_KEY = "channel IS NOT NULL AND campaign IS NOT NULL"
HAS_REPORT_KEY = f"report_date IS NOT NULL AND {HAS_CAMPAIGN_KEY}"
REVENUE_KEY = ("event_date", *CAMPAIGN_KEY)
REPORT_KEY = ("report_date", *CAMPAIGN_KEY)
# A key containing a null can have both a spend row and a revenue row, so converted_users is the tie-breaker.
REPORT_SORT_COLUMNS = (*REPORT_KEY, "converted_users")


def spend_sum_exprs() -> dict[str, Expression]:
    """Return sum expressions for ``total_spend`` and ``total_impressions`` that default to 0."""
    return {
        "total_spend": money_sum("total_spend"),
        "total_impressions": "coalesce(sum(total_impressions), 0)",
    }


def buyer_revenue(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by buyer and revenue key. All measures are additive, including the distinct buyer count."""
    return (
        ledger.groupBy("user_id", *REVENUE_KEY)
        .agg(*aliased_columns(converted_users="1L", **revenue_sum_exprs()))
        .drop("user_id")
    )


def aggregate_revenue(revenue: DataFrame, *keys: str) -> DataFrame:
    """Sum revenue mart rows or per-buyer rows by ``keys``. A buyer is counted once per input row they appear in."""
    return revenue.groupBy(*keys).agg(
        *aliased_columns(converted_users="sum(converted_users)", **revenue_sum_exprs())
    )


def select_spend_facts(spend: DataFrame) -> DataFrame:
    """Drop ``cpm`` and rename the staged spend columns to match the report schema."""
    renames = {
        "spend_date": "report_date",
        "spend_usd": "total_spend",
        "impressions": "total_impressions",
    }
    return spend.drop("cpm").withColumnsRenamed(renames)


def union_spend_facts(touches: DataFrame, spend: DataFrame) -> DataFrame:
    """Union touch rows and staged spend with a common ``report_date``, filling missing columns with null.

    Aggregating the result aligns revenue and spend at any grain like a full outer join, with one shuffle and no sort.
    """
    touch_facts = touches.withColumnRenamed("event_date", "report_date")
    return touch_facts.unionByName(select_spend_facts(spend), allowMissingColumns=True)


def aggregate_daily_spend(spend: DataFrame) -> DataFrame:
    """Sum staged spend and impressions by day, channel and campaign."""
    return (
        select_spend_facts(spend)
        .groupBy(*REPORT_KEY)
        .agg(*aliased_columns(**spend_sum_exprs()))
    )


def join_revenue_and_spend(revenue: DataFrame, spend: DataFrame) -> DataFrame:
    """Combine revenue and spend with full outer join semantics, keeping unpaid channels and spend without revenue.

    Null keys never match. Missing amounts default to 0, but ``converted_users`` stays null when there is no revenue.
    """
    unkeyed_spend_flag = aliased_columns(
        is_unkeyed_spend=f"converted_users IS NULL AND NOT ({HAS_REPORT_KEY})"
    )
    sum_exprs = aliased_columns(
        converted_users="sum(converted_users)",
        **spend_sum_exprs(),
        **revenue_sum_exprs(),
    )
    return (
        union_spend_facts(revenue, spend)
        .groupBy(*REPORT_KEY, *unkeyed_spend_flag)
        .agg(*sum_exprs)
        .drop("is_unkeyed_spend")
    )


def add_report_metrics(df: DataFrame) -> DataFrame:
    """Add ROAS for each attribution model, cost per thousand impressions (CPM) and cost per acquisition (CPA)."""
    metrics = {
        f"roas_{model}": rounded_ratio(f"revenue_{model}", "total_spend")
        for model in ATTRIBUTION_MODELS
    }
    metrics["cpm"] = rounded_ratio("total_spend", "total_impressions", per=1000)
    metrics["cpa_linear"] = rounded_ratio("total_spend", "converted_users")
    return df.withColumns(metrics)


def build_roas_report(revenue: DataFrame, spend: DataFrame) -> DataFrame:
    """Build the ROAS report from staged spend and either the revenue mart or its partial aggregates."""
    return add_report_metrics(join_revenue_and_spend(revenue, spend))
