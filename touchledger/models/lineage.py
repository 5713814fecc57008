"""The dependency graph of all models over one set of raw tables, built lazily on first access."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import Expression, aliased_columns
from touchledger.functions.weights import REVENUE_COLUMNS
from touchledger.models import credit, marts, staging, steps, touchpoints
from touchledger.models.period import Period, detect_tracked_period
from touchledger.operators.groups import GroupedRows
from touchledger.operators.skew import HeavyKeys
from touchledger.sources.schemas import TABLES
from touchledger.sources.scratch import materialize
from touchledger.sources.store import Store
from touchledger.sources.tables import read_table

JOURNEY_TABLE = "int_user_touchpoints"
REVENUE_MART = "mart_attributed_revenue"
REPORT_MART = "mart_roas_by_channel"

# The six published models in dependency order, mapped to the Models attributes that expose them.
_MODEL_ATTRIBUTES = {
    staging.EVENTS.name: "events",
    staging.CONVERSIONS.name: "conversions",
    staging.SPEND.name: "spend",
    JOURNEY_TABLE: "touchpoints",
    REVENUE_MART: "revenue",
    REPORT_MART: "report",
}
MODEL_NAMES = tuple(_MODEL_ATTRIBUTES)


def _read_built_tables(store: Store) -> dict[str, DataFrame]:
    return {
        table: store.read(table)
        for table in (JOURNEY_TABLE, REVENUE_MART, REPORT_MART)
        if table in store
    }


class Models:
    """Exposes the models as DataFrames. ``raw`` loads an input table by name.

    >>> Models.from_folder(spark, "/data/marketing").report.show()

    The journey table and the marts are computed from the inputs unless they are supplied by name in ``built``.
    """

    def __init__(
        self,
        raw: Callable[[str], DataFrame],
        built: Mapping[str, DataFrame] | None = None,
    ):
        # List each table's files only once so that all models read the same snapshot.
        self.raw = cache(raw)
        self._built = dict(built or {})

    @classmethod
    def of(cls, spark: SparkSession, source: ModelSource) -> Models:
        """Create models from a data or warehouse directory, or return an existing ``Models`` instance unchanged."""
        if isinstance(source, Models):
            return source
        if Store.exists_at(spark, source):
            return cls.from_store(Store(spark, source))
        return cls.from_folder(spark, source)

    @classmethod
    def from_store(cls, store: Store) -> Models:
        """Create models from the raw tables loaded or merged into a store, reusing its materialized tables."""

        def read_raw_table(table: str) -> DataFrame:
            if table not in store:
                raise ValueError(
                    f"The job reads {table}, which {store.path} does not hold."
                )
            df = store.read(table)
            return (
                df.where("NOT is_deleted") if "is_deleted" in df.columns else df
            ).select(*TABLES[table].names)

        return cls(read_raw_table, _read_built_tables(store))

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Models:
        """Create models from the Parquet tables in a data directory."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> Models:
        """Create models from DataFrames passed as ``raw_events=``, ``conversions=``, ``ad_spend=`` and so on."""

        def get_raw_table(table: str) -> DataFrame:
            if table not in tables:
                raise ValueError(
                    f"The job reads {table}, but was given only {', '.join(tables)}."
                )
            return tables[table]

        return cls(get_raw_table)

    def using(self, store: Store) -> Models:
        """Return a copy that reads the journey table and the marts from ``store`` where available."""
        built = _read_built_tables(store)
        if not built:
            raise ValueError(f"No model has been built in {store.path}.")
        return Models(self.raw, built)

    def sharing(self, model: str) -> Models:
        """Eagerly materialize ``model`` if needed and return models that reuse the result downstream."""
        if model in self._built:
            return self
        return Models(self.raw, {**self._built, model: materialize(self[model], model)})

    def __getitem__(self, model: str) -> DataFrame:
        """Return one of the six models by its published name."""
        return getattr(self, _MODEL_ATTRIBUTES[model])

    @cached_property
    def events(self) -> DataFrame:
        """Staged touches."""
        return staging.EVENTS.stage(self.raw("raw_events"))

    @cached_property
    def conversions(self) -> DataFrame:
        """Staged orders."""
        return staging.CONVERSIONS.stage(self.raw("conversions"))

    @cached_property
    def spend(self) -> DataFrame:
        """Staged ad spend."""
        return staging.SPEND.stage(self.raw("ad_spend"))

    @cached_property
    def period(self) -> Period:
        """The date range covered by touches and orders, ignoring outlier dates."""
        return detect_tracked_period(self.events, self.conversions)

    @cached_property
    def heavy_users(self) -> HeavyKeys:
        """Skewed user keys that must be split across tasks. Detection reads only the ids from the raw events."""
        return touchpoints.heavy_users(self.raw("raw_events"), self.conversions)

    @cached_property
    def _built_journeys(self) -> GroupedRows:
        return GroupedRows.of(self.touchpoints, "user_id")

    @cached_property
    def pairs(self) -> GroupedRows:
        """Touches joined to the orders they precede, before positions are assigned."""
        if JOURNEY_TABLE in self._built:
            return self._built_journeys.transform(
                lambda df: df.drop(*touchpoints.POSITION_COLUMNS)
            )
        return touchpoints.join_touches_to_orders(
            self.events, self.conversions, self.heavy_users
        )

    @cached_property
    def touchpoints(self) -> DataFrame:
        """The journey table."""
        is_built = JOURNEY_TABLE in self._built
        df = (
            self._built[JOURNEY_TABLE]
            if is_built
            else touchpoints.number_touches(self.pairs).rows()
        )
        return df.select(*touchpoints.TOUCHPOINT_COLUMNS)

    @cached_property
    def credited(self) -> GroupedRows:
        """Journey table rows with weights and revenue for every attribution model."""
        if JOURNEY_TABLE in self._built:
            return credit.attribute_journeys(self._built_journeys)
        return credit.attribute_pairs(self.pairs)

    def ledger(
        self, through: str = "campaign", **extra_cols: Expression
    ) -> GroupedRows:
        """Return additive credit with ``extra_cols`` to group by; see :func:`credit.build_credit_ledger`."""
        if JOURNEY_TABLE in self._built:
            return self.credited.with_columns(touches="1L", **extra_cols)
        return credit.build_credit_ledger(
            self.pairs.with_columns(**extra_cols), through, *extra_cols
        )

    @cached_property
    def _revenue_parts(self) -> DataFrame:
        """Partial aggregates that roll up to the revenue mart."""
        if REVENUE_MART in self._built:
            return self._built[REVENUE_MART]
        return self.ledger().transform(marts.buyer_revenue).rows()

    @cached_property
    def revenue(self) -> DataFrame:
        """The revenue mart."""
        if REVENUE_MART in self._built:
            return self._built[REVENUE_MART]
        return marts.aggregate_revenue(self._revenue_parts, *marts.REVENUE_KEY)

    @cached_property
    def report(self) -> DataFrame:
        """The return on ad spend (ROAS) mart."""
        if REPORT_MART in self._built:
            return self._built[REPORT_MART]
        return marts.build_roas_report(self._revenue_parts, self.spend)

    def report_between(self, start_date: date, end_date: date) -> DataFrame:
        """Build the report for an inclusive date range, filtering revenue and spend before aggregation."""
        date_filter = f"BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        revenue = self._revenue_parts.where(f"event_date {date_filter}")
        return marts.build_roas_report(
            revenue, self.spend.where(f"spend_date {date_filter}")
        )

    @cached_property
    def report_facts(self) -> DataFrame:
        """Spend, impression and revenue facts that roll up to the report, without first aggregating by day."""
        is_built = REPORT_MART in self._built
        facts = (
            self.report
            if is_built
            else marts.union_spend_facts(self.ledger().rows(), self.spend)
        )
        return facts.select(
            *marts.REPORT_KEY, "total_spend", "total_impressions", *REVENUE_COLUMNS
        )

    def report_totals(self, *keys: str) -> DataFrame:
        """Sum the report's spend, impressions and revenue by ``keys``, grouping null keys together."""
        return self.report_facts.groupBy(*keys).agg(
            *aliased_columns(**marts.spend_sum_exprs(), **credit.revenue_sum_exprs())
        )

    @cached_property
    def steps(self) -> GroupedRows:
        """Journey steps for converters and non-converters, before positions are assigned."""
        return steps.build_user_steps(
            self.events,
            self.conversions,
            touchpoints.heavy_users(self.raw("raw_events")),
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """Journey steps aggregated to one row per user."""
        return steps.user_profiles(self.steps)


# A job's input: a data directory, a warehouse directory, or a Models instance backed by DataFrames or a store.
ModelSource = str | Models
