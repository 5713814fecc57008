"""Revenue maturation and projection. Orders lag touches by days or weeks, so ROAS on recent spend is understated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, product, try_divide

from touchledger.functions.clock import week_start
from touchledger.functions.columns import column_map, aliased_columns, stack_rows
from touchledger.functions.money import cents_sum, money_sum
from touchledger.functions.weights import DAYS_TO_ORDER
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import union_spend_facts
from touchledger.sources.scratch import materialize


def _build_facts_with_delay(models: Models) -> DataFrame:
    """Union spend and attribution rows with a non-null date and channel. ``delay`` is the conversion lag in days."""
    attribution_df = (
        models.ledger(through="channel").rows().withColumn("delay", expr(DAYS_TO_ORDER))
    )
    return union_spend_facts(attribution_df, models.spend).where(
        "report_date IS NOT NULL AND channel IS NOT NULL"
    )


def revenue_maturation(
    spark: SparkSession,
    source: ModelSource,
    horizon_days: Sequence[int] = (0, 1, 7, 14, 30, 60),
) -> DataFrame:
    """Return cumulative revenue and ROAS by week, channel and horizon, so that recent weeks can be compared fairly."""
    revenue_by_horizon = {
        days: cents_sum(f"if(delay <= {days:d}, revenue_linear, 0)")
        for days in horizon_days
    }
    agg_exprs = aliased_columns(
        final_revenue=cents_sum("revenue_linear"),
        total_spend=money_sum("total_spend"),
        **{f"earned_{days}": revenue for days, revenue in revenue_by_horizon.items()},
    )
    unpivot_expr = stack_rows(
        {"horizon_days": days, "revenue": f"earned_{days}"}
        for days in revenue_by_horizon
    )
    return (
        _build_facts_with_delay(Models.of(spark, source))
        .groupBy(*aliased_columns(week_start=week_start("report_date")), "channel")
        .agg(*agg_exprs)
        .select("week_start", "channel", unpivot_expr, "final_revenue", "total_spend")
        .withColumn("roas", try_divide("revenue", "total_spend"))
    )


def _estimate_remaining_growth(cohorts_df: DataFrame) -> DataFrame:
    """Estimate the remaining revenue growth (cumulative development factor) for each channel and cohort ``age``.

    Each age-to-age factor is estimated from all daily cohorts that have reached the later age.
    """
    agg_exprs = aliased_columns(
        so_far=cents_sum("revenue"), before=cents_sum("if(delay < age, revenue, 0)")
    )
    age_to_age_factor = expr("if(before > 0 AND so_far > 0, so_far / before, 1)")
    later_ages_window = (
        Window.partitionBy("channel")
        .orderBy(desc("age"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cohorts_df.withColumn("age", expr("explode(sequence(delay, age))"))
        .groupBy("channel", "age")
        .agg(*agg_exprs)
        .select(
            "channel",
            "age",
            product(age_to_age_factor).over(later_ages_window).alias("growth"),
        )
    )


def projected_weekly_roas(
    spark: SparkSession,
    source: ModelSource,
    horizon_days: int = 60,
    as_of: date | str | None = None,
) -> DataFrame:
    """Project the linear-attribution revenue and ROAS that each week's touches will reach within ``horizon_days``.

    Uses the chain-ladder method (Mack, 1993): recent daily cohorts are assumed to develop as the channel's older
    cohorts did at the same age. Only data up to ``as_of`` is used, by default the last day of the tracked period.
    """
    models = Models.of(spark, source)
    as_of_sql = f"DATE '{as_of or models.period.last}'"
    cohorts_df = (
        _build_facts_with_delay(models)
        .withColumn(
            "age", expr(f"least(datediff({as_of_sql}, report_date), {horizon_days:d})")
        )
        .where("coalesce(delay, 0) <= age")
        .groupBy(
            *aliased_columns(week_start=week_start("report_date")),
            "channel",
            "age",
            "delay",
        )
        .agg(
            *aliased_columns(
                revenue=cents_sum("revenue_linear"),
                total_spend=money_sum("total_spend"),
            )
        )
    )
    cohorts_df = materialize(cohorts_df, "days")
    agg_exprs = aliased_columns(
        total_spend=money_sum("total_spend"),
        revenue=cents_sum("revenue"),
        projected_revenue="sum(revenue * coalesce(growth, 1))",
    )
    roas_exprs = column_map(
        roas="try_divide(revenue, total_spend)",
        projected_roas="try_divide(projected_revenue, total_spend)",
    )
    cohorts_with_growth_df = cohorts_df.join(
        _estimate_remaining_growth(cohorts_df), ["channel", "age"], "left"
    )
    return (
        cohorts_with_growth_df.groupBy("week_start", "channel")
        .agg(*agg_exprs)
        .withColumns({**roas_exprs, "as_of": expr(as_of_sql)})
    )
