"""Holdout tests: a campaign's incremental effect, measured against a randomly withheld control group.

A member is a user enrolled in a test. Their earliest assignment determines their enrolment time and arm, and they
count whether or not the campaign reached them (intention to treat). Assignments with a null in any column are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, rank

from touchledger.functions.columns import column_map, aliased_columns
from touchledger.functions.money import cents_sum, money_sum, round_cents
from touchledger.functions.names import normalise_name_sql
from touchledger.functions.weights import REVENUE_COLUMNS, unpivot_models
from touchledger.models.credit import revenue_sum_exprs
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import CAMPAIGN_KEY
from touchledger.models.touchpoints import heavy_users
from touchledger.operators.groups import GroupedRows
from touchledger.operators.skew import lookup_join
from touchledger.reports.channels import channel_model_comparison
from touchledger.sources.scratch import materialize, materialize_if_large

MAX_LEAK_SHARE = 0.25
MAX_BALANCE_Z = 3

_MEMBER_KEY = ("user_id", *CAMPAIGN_KEY)
_ARMS = {"offered": "NOT is_withheld", "withheld": "is_withheld"}
_HAS_BOTH_ARMS = "offered_users > 0 AND withheld_users > 0"


def _get_experiment_members(models: Models) -> DataFrame:
    assignments = models.raw("holdout_assignments").dropna()
    assignments = assignments.withColumns(
        column_map(**{name: normalise_name_sql(name) for name in CAMPAIGN_KEY})
    )
    aggs = aliased_columns(
        earliest="min(struct(assigned_at, assignment_id, is_withheld))",
        has_switched="min(is_withheld) <> max(is_withheld)",
    )
    members = assignments.groupBy(*_MEMBER_KEY).agg(*aggs)
    return materialize_if_large(
        members.select(
            *_MEMBER_KEY, "earliest.assigned_at", "earliest.is_withheld", "has_switched"
        )
    )


def _per_arm_counts_sql(**conditions: str) -> dict[str, str]:
    """Build SQL expressions, keyed ``<arm>_<name>``, that count each arm's members matching each condition."""
    return {
        f"{arm}_{name}": f"count_if({in_arm} AND {condition})"
        for name, condition in conditions.items()
        for arm, in_arm in _ARMS.items()
    }


def _compute_lift(members: DataFrame, orders: DataFrame) -> DataFrame:
    since_enrolment = expr("conversion_timestamp >= assigned_at")
    converters = GroupedRows.of_join(
        members, orders, heavy_users(members, orders), condition=since_enrolment
    ).aggregated(
        *CAMPAIGN_KEY,
        "is_withheld",
        worth="min(struct(conversion_timestamp, order_value)).order_value",
    )
    aggs = aliased_columns(
        **_per_arm_counts_sql(users="worth IS NULL", converters="worth IS NOT NULL"),
        **{
            f"{arm}_worth": money_sum(f"if({in_arm}, worth, 0)")
            for arm, in_arm in _ARMS.items()
        },
    )
    offered_rate, withheld_rate = (
        f"try_divide({arm}_converters, {arm}_users)" for arm in _ARMS
    )
    variances = (
        f"try_divide({p} * (1 - {p}), {arm}_users)"
        for arm, p in zip(_ARMS, (offered_rate, withheld_rate), strict=True)
    )
    mean_revenue_diff = " - ".join(
        f"try_divide({arm}_worth, {arm}_users)" for arm in _ARMS
    )
    effects = column_map(
        lift=f"{offered_rate} - {withheld_rate}",
        std_error=f"sqrt({' + '.join(variances)})",
        caused_conversions=f"({offered_rate} - {withheld_rate}) * offered_users",
        caused_revenue=f"({mean_revenue_diff}) * offered_users",
    )
    tests = (
        members.unionByName(converters, allowMissingColumns=True)
        .groupBy(*CAMPAIGN_KEY)
        .agg(*aggs)
    )
    return tests.withColumns(effects).drop("offered_worth", "withheld_worth")


def holdout_lift(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Measure each tested campaign's incremental conversions and revenue relative to its withheld group.

    A member's revenue is the value of their first order at or after enrolment. Effects are null if an arm is empty.
    """
    models = Models.of(spark, source)
    return _compute_lift(_get_experiment_members(models), models.conversions)


def _check_experiment_health(members: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each test's health status, pre-aggregating touches by user and by member key before the joins."""
    last_exposure = events.groupBy(*_MEMBER_KEY).agg(
        *aliased_columns(last_met="max(event_timestamp)")
    )
    first_seen = events.groupBy("user_id").agg(
        *aliased_columns(first_seen="min(event_timestamp)")
    )
    counts = aliased_columns(
        **_per_arm_counts_sql(users="true"),
        switched_users="count_if(has_switched)",
        **_per_arm_counts_sql(
            reached="last_met >= assigned_at", known="first_seen < assigned_at"
        ),
    )
    pooled_rate = "(offered_known + withheld_known) / (offered_users + withheld_users)"
    std_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / offered_users + 1 / withheld_users))"
    z_score = f"try_divide(offered_known / offered_users - withheld_known / withheld_users, {std_error})"
    status = f"""
        CASE WHEN NOT ({_HAS_BOTH_ARMS}) THEN 'one_arm'
             WHEN withheld_reached / withheld_users > {MAX_LEAK_SHARE}D * offered_reached / offered_users THEN 'leaky'
             WHEN round(abs(balance_z), 6) > {MAX_BALANCE_Z} THEN 'unbalanced'
             ELSE 'sound' END"""
    return (
        members.join(last_exposure, list(_MEMBER_KEY), "left")
        .join(first_seen, "user_id", "left")
        .groupBy(*CAMPAIGN_KEY)
        .agg(*counts)
        .withColumn("balance_z", expr(f"if({_HAS_BOTH_ARMS}, {z_score}, NULL)"))
        .withColumn("status", expr(status))
    )


def holdout_health_checks(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Flag tests with an empty arm, a contaminated control group, or pre-enrolment imbalance between the arms.

    ``balance_z`` is the two-proportion z-score for the share of each arm that visited before enrolment.
    """
    models = Models.of(spark, source)
    return _check_experiment_health(_get_experiment_members(models), models.events)


def holdout_model_calibration(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Rank attribution models by RMSE against the tests that pass health checks, and calibrate each channel's ROAS.

    A test's credited revenue covers the campaign's touches on offered members at or after enrolment. ``factor`` is
    incremental revenue per credited dollar, and ``calibrated_roas`` applies it to the whole channel's ROAS.
    """
    models = Models.of(spark, source)
    members = materialize(_get_experiment_members(models), "members")
    offered = members.where(_ARMS["offered"]).select(*_MEMBER_KEY, "assigned_at")
    touches = lookup_join(
        models.credited.rows(),
        offered,
        _MEMBER_KEY,
        "inner",
        expr("event_timestamp >= assigned_at"),
    )
    tests = (
        _compute_lift(members, models.conversions)
        .join(
            _check_experiment_health(members, models.events).where("status = 'sound'"),
            list(CAMPAIGN_KEY),
            "left_semi",
        )
        .join(
            touches.groupBy(*CAMPAIGN_KEY).agg(*aliased_columns(**revenue_sum_exprs())),
            list(CAMPAIGN_KEY),
            "left",
        )
        .fillna(0.0, list(REVENUE_COLUMNS))
    )
    aggs = aliased_columns(
        tests="count(*)",
        caused_revenue="sum(caused_revenue)",
        credited_revenue=cents_sum("revenue"),
        rms_error="sqrt(avg(pow(revenue - caused_revenue, 2)))",
    )
    calibration_columns = column_map(
        trust_rank=rank().over(
            Window.partitionBy("channel").orderBy(round_cents("rms_error"))
        ),
        factor="if(credited_revenue > 0, caused_revenue / credited_revenue, NULL)",
    )
    reported_roas = channel_model_comparison(spark, models).selectExpr(
        "channel", "model", "roas AS reported_roas"
    )
    return (
        tests.select("channel", "caused_revenue", unpivot_models("revenue"))
        .groupBy("channel", "model")
        .agg(*aggs)
        .withColumns(calibration_columns)
        .join(reported_roas, ["channel", "model"], "left")
        .withColumn("calibrated_roas", expr("reported_roas * factor"))
    )
