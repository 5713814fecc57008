"""User-level predictions from touch data with Spark ML. Models train on earlier users and score later ones."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, ln

from touchledger.functions.clock import timestamp
from touchledger.functions.columns import aliased_columns
from touchledger.functions.names import CHANNEL_GROUPS
from touchledger.journeys.funnel import funnel_steps
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import GROUP_STEP_COLUMNS, user_profiles
from touchledger.operators.groups import GroupedRows
from touchledger.sources.scratch import materialize

_NUMERIC_FEATURES = {
    "log_steps": "ln(least(total_steps, 50))",
    "log_seconds": "coalesce(log_seconds, 0)",
    "has_no_seconds": "double(log_seconds IS NULL)",
    **{
        f"share_of_{step_column}": f"{step_column} / total_steps"
        for step_column in GROUP_STEP_COLUMNS
    },
    **{
        f"opened_by_{group}": f"double(first_channel = '{group}')"
        for group in CHANNEL_GROUPS
    },
}
# Categorical values map to a fixed number of one-hot buckets, so unseen values need no pass to build a vocabulary.
_DEVICE_SLOTS = 32
_CATEGORY_SLOTS = 11
# The ridge penalty has the weight of this many examples, so it stabilises small fits and barely affects large ones.
_PENALTY_EXAMPLES = 50.0


def _build_features(
    steps: GroupedRows, *passthrough_exprs: str, **categorical_aggs: str
) -> DataFrame:
    """Build one row per user with a ``features`` vector that includes the one-hot encoded ``categorical_aggs``."""
    log_seconds = "avg(ln(least(session_duration_seconds, 1800))) FILTER (WHERE session_duration_seconds > 0)"
    profiles = user_profiles(
        steps, through="device", log_seconds=log_seconds, **categorical_aggs
    )
    columns = aliased_columns(
        **_NUMERIC_FEATURES, first_device="hash(first_step.device)"
    )
    examples = materialize(
        profiles.select(
            "user_id", *map(expr, passthrough_exprs), *columns, *categorical_aggs
        ),
        "examples",
    )
    indicators = [
        f"double(pmod({name}, {num_buckets}) <=> {bucket})"
        for name, num_buckets in {
            "first_device": _DEVICE_SLOTS,
            **dict.fromkeys(categorical_aggs, _CATEGORY_SLOTS),
        }.items()
        for bucket in range(num_buckets)
    ]
    return examples.withColumn(
        "features",
        array_to_vector(expr(f"array({', '.join([*_NUMERIC_FEATURES, *indicators])})")),
    )


def conversion_propensity(
    spark: SparkSession,
    source: ModelSource,
    train_before: date | str = "2025-01-15",
    score_from: date | str = "2025-01-30",
) -> DataFrame:
    """Predict from first-day activity whether users who did not convert that day will do so in the next two weeks.

    Trains a logistic regression on users first seen before ``train_before`` and scores those first seen on or after
    ``score_from``. ``bought`` is the outcome observed so far.
    """
    first_day_end = "arrived_at + INTERVAL '24' HOUR"
    first_day_steps = (
        funnel_steps(Models.of(spark, source))
        .with_totals(arrived_at="min(event_timestamp)")
        .where(
            f"event_timestamp <= {first_day_end} AND (conversion_timestamp <= {first_day_end}) IS NOT TRUE"
        )
    )
    bought = (
        "(conversion_timestamp <= first_seen + INTERVAL '360' HOUR) IS TRUE AS bought"
    )
    users = _build_features(
        first_day_steps,
        "first_seen",
        bought,
        lowest="min(stage_order)",
        highest="max(stage_order)",
    )
    training = users.where(col("first_seen") < timestamp(train_before)).withColumn(
        "label", expr("double(bought)")
    )
    scored = users.where(col("first_seen") >= timestamp(score_from))

    num_examples, num_buyers = training.selectExpr(
        "count(*)", "count_if(bought)"
    ).first()
    if 0 < num_buyers < num_examples:
        model = LogisticRegression(
            regParam=_PENALTY_EXAMPLES / num_examples, tol=1e-4
        ).fit(training)
        scored = model.transform(scored).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = scored.withColumn("score", lit((num_buyers + 1) / (num_examples + 2)))
    return scored.select("user_id", "first_seen", "bought", "score")


def order_value_model(
    spark: SparkSession, source: ModelSource, score_from: date | str = "2025-02-01"
) -> DataFrame:
    """Predict log order value from the preceding journey, for value-based bidding.

    Trains a ridge regression on orders before ``score_from`` and scores those on or after it.
    """
    steps = Models.of(spark, source).steps.where("order_value > 0")
    buyers = _build_features(steps, "conversion_timestamp", "order_value")
    is_scored = col("conversion_timestamp") >= timestamp(score_from)
    training = buyers.where(~is_scored).withColumn("label", ln("order_value"))
    scored = buyers.where(is_scored)

    num_examples, min_label, max_label = training.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if num_examples and min_label < max_label:
        model = LinearRegression(
            regParam=_PENALTY_EXAMPLES / num_examples, solver="normal"
        ).fit(training)
        scored = model.transform(scored)
    else:
        scored = scored.withColumn("prediction", lit(min_label or 0.0))
    return scored.selectExpr(
        "user_id", "order_value", "prediction AS predicted_log_value"
    )
