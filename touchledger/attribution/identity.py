"""Identity resolution: link the anonymous ids that a person accumulates each time a browser resets its id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchledger.functions.columns import column_map, aliased_columns
from touchledger.models.credit import build_credit_ledger, revenue_sum_exprs
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.touchpoints import (
    ORDER_COLUMNS,
    PRECEDES_ORDER,
    get_first_orders,
    get_first_event_per_session,
    heavy_users,
)
from touchledger.operators.components import connected_components
from touchledger.operators.groups import GroupedRows
from touchledger.operators.skew import lookup_join, salted_join
from touchledger.sources.scratch import materialize
from touchledger.sources.warehouse import Warehouse


def resolve_identities(events: DataFrame) -> DataFrame:
    """Return the ``person_id`` and ``person_size`` of each user id that shares a session with another.

    Each id is linked only to the session's minimum id, which avoids generating all pairs for sessions with many ids.
    """
    session_users = events.where("user_id <> '' AND session_id <> ''").select(
        "session_id", "user_id"
    )
    edges = (
        GroupedRows.of(session_users, "session_id")
        .with_totals(other="min(user_id)")
        .rows()
    )
    components = connected_components(edges.selectExpr("user_id AS one", "other"))
    persons = GroupedRows.of(components, "component").with_totals(
        person_id="min(node)", person_size="count(*)"
    )
    return persons.rows().selectExpr("node AS user_id", "person_id", "person_size")


def _fill_unlinked_identities(df: DataFrame) -> DataFrame:
    return df.withColumns(
        column_map(
            person_id="coalesce(person_id, user_id)",
            person_size="coalesce(person_size, 1)",
        )
    )


def stitch_user_ids(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Save and return the mapping from user ids to persons, so that an id reset does not split a journey.

    Ids that share a session are linked transitively into one person, whose ``person_id`` is their minimum user id.
    """
    events = Models.of(spark, source).events
    id_map = _fill_unlinked_identities(
        events.select("user_id")
        .distinct()
        .join(resolve_identities(events), "user_id", "left")
    )
    return Warehouse.of(spark, warehouse).save(
        "intermediate", "user_persons", id_map, "The person behind each user id"
    )


def _get_buyer_ids(models: Models) -> DataFrame:
    """Return every user id that belongs to a buyer, with the ``person_id`` and that person's first order."""
    persons = materialize(resolve_identities(models.events), "persons")
    orders = _fill_unlinked_identities(
        lookup_join(models.conversions, persons, ["user_id"], "left")
    )
    first_orders = get_first_orders(
        orders.withColumn("user_id", col("person_id")), "person_id", "person_size"
    )
    first_orders = materialize(first_orders, "orders")
    stitched_orders = first_orders.where("person_size > 1").drop(
        "user_id", "person_size"
    )
    return first_orders.where("person_size = 1").unionByName(
        lookup_join(persons, stitched_orders, ["person_id"], "inner")
    )


def stitched_attribution(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute person-level channel attribution under all five models, using deduplicated sessions and first orders."""
    models = Models.of(spark, source)
    touches = salted_join(
        models.events, _get_buyer_ids(models), heavy_users(models.events)
    ).where(PRECEDES_ORDER)
    person_touches = touches.withColumn("user_id", col("person_id"))
    sessions = materialize(
        get_first_event_per_session(
            person_touches, "channel", "person_size", *ORDER_COLUMNS
        ),
        "sessions",
    )
    ledger = build_credit_ledger(
        GroupedRows.of(sessions, "user_id"), "channel", "person_size"
    )
    per_person = ledger.aggregated(
        "person_size", "channel", touches="sum(touches)", **revenue_sum_exprs()
    )
    count_exprs = aliased_columns(
        touches="sum(touches)",
        converted_persons="count(*)",
        stitched_persons="count_if(person_size > 1)",
    )
    return per_person.groupBy("channel").agg(
        *count_exprs, *aliased_columns(**revenue_sum_exprs())
    )
