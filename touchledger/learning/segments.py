"""K-means segmentation of users by channel mix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from touchledger.functions.columns import aliased_columns
from touchledger.functions.names import CHANNEL_GROUPS, group_name_sql
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import GROUP_STEP_COLUMNS
from touchledger.sources.scratch import materialize

Centroids = Mapping[int, Sequence[float]]

_SHARE_COLUMNS = tuple(f"share_{group}" for group in CHANNEL_GROUPS)
_DOMINANT_GROUP_SQL = f"int(array_position(array({', '.join(_SHARE_COLUMNS)}), greatest({', '.join(_SHARE_COLUMNS)})) - 1)"
# Converged when reassignment would cut the squared distance by more than the margin for at most this fraction of users.
_UNSTABLE_FRACTION = 0.005
_MARGIN = 0.0009
_MAX_ITERATIONS = 300


def _centroid_distances_sql(centroids: Centroids) -> str:
    """Build SQL for an array of a mix's squared distances to each centroid, with null for empty segments.

    The mix's own squared norm is omitted because it is the same for every centroid.
    """

    def distance_sql(centroid: Sequence[float]) -> str:
        products = [
            f"{share} * {2 * value:.9f}D"
            for share, value in zip(_SHARE_COLUMNS, centroid, strict=True)
        ]
        return " - ".join([f"{sum(value**2 for value in centroid):.9f}D", *products])

    return f"array({', '.join(distance_sql(centroids[i]) if i in centroids else 'double(NULL)' for i in range(len(_SHARE_COLUMNS)))})"


def _materialize_non_null(mixes: DataFrame, label: str) -> DataFrame:
    """Materialize rows and mark the shares non-nullable. Null checks make the distance code too large to compile."""
    return materialize(mixes, label).withColumns(
        {share: expr(f"coalesce({share}, 0D)") for share in _SHARE_COLUMNS}
    )


def _assign_segments(mixes: DataFrame, centroids: Centroids | None) -> DataFrame:
    """Assign each mix a ``segment`` by nearest centroid, or by dominant channel if ``centroids`` is None."""
    if centroids is None:
        return mixes.withColumn("segment", expr(_DOMINANT_GROUP_SQL))
    nearest = expr("int(array_position(distances, array_min(distances)) - 1)")
    return mixes.withColumn(
        "distances", expr(_centroid_distances_sql(centroids))
    ).withColumn("segment", nearest)


def _collect_segment_stats(assigned: DataFrame, unstable_condition: str) -> list[Row]:
    centroid = f"array({', '.join(f'sum({share} * users) / sum(users)' for share in _SHARE_COLUMNS)})"
    aggs = aliased_columns(
        centre=centroid,
        users="sum(users)",
        unsettled=f"sum(if({unstable_condition}, users, 0))",
    )
    return assigned.groupBy("segment").agg(*aggs).collect()


def _fit_kmeans(mixes: DataFrame) -> tuple[Centroids | None, Centroids]:
    """Run Lloyd's algorithm, initialised by dominant channel. Return the assignment centroids and segment means."""
    centroids = None
    means = {
        row.segment: row.centre
        for row in _collect_segment_stats(_assign_segments(mixes, None), "false")
    }
    for _ in range(_MAX_ITERATIONS):
        reassigned = _assign_segments(
            _assign_segments(mixes, centroids).withColumnRenamed(
                "segment", "segment_before"
            ),
            means,
        )
        stats = _collect_segment_stats(
            reassigned, f"distances[segment_before] - distances[segment] > {_MARGIN}D"
        )
        if sum(row.unsettled for row in stats) <= _UNSTABLE_FRACTION * sum(
            row.users for row in stats
        ):
            return centroids, means
        centroids = means
        means = {row.segment: row.centre for row in stats}
    raise RuntimeError("The segments did not settle.")


def journey_segments(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Cluster users into eight segments by channel mix.

    Initialising by dominant channel needs no random seed, and k-means can only improve on that grouping. Iterations
    run over the distinct mixes, which are far fewer than the users.
    """
    shares = {
        share: f"{steps} / total_steps"
        for share, steps in zip(_SHARE_COLUMNS, GROUP_STEP_COLUMNS, strict=True)
    }
    users = _materialize_non_null(
        Models.of(spark, source).profiles.select(
            "user_id", "converted", *aliased_columns(**shares)
        ),
        "users",
    )
    centroids, means = _fit_kmeans(
        _materialize_non_null(
            users.groupBy(*_SHARE_COLUMNS).agg(*aliased_columns(users="count(*)")),
            "mixes",
        )
    )
    squared_norm = " + ".join(f"{share} * {share}" for share in _SHARE_COLUMNS)
    distance = (
        f"greatest({squared_norm} + {_centroid_distances_sql(means)}[segment], 0D)"
    )
    segment_columns = aliased_columns(
        main_channel=group_name_sql(_DOMINANT_GROUP_SQL),
        segment="segment",
        distance=distance,
    )
    return _assign_segments(users, centroids).select(
        "user_id", "converted", *segment_columns
    )
