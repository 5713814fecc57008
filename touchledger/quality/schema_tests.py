"""Declarative schema tests for the staging tables and marts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession

from touchledger.functions.columns import (
    aliased_columns,
    string_literals_sql,
    stack_rows,
)
from touchledger.functions.names import CHANNELS
from touchledger.models.lineage import (
    JOURNEY_TABLE,
    REPORT_MART,
    REVENUE_MART,
    Models,
    ModelSource,
)
from touchledger.models.staging import CONVERSIONS, EVENTS, SPEND
from touchledger.sources.tables import create_local_df
from touchledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AUDIT = "audit"
TEST_RESULTS = "test_results"

_TIME_COLUMNS = {
    EVENTS.name: "event_timestamp",
    CONVERSIONS.name: "conversion_timestamp",
    SPEND.name: "spend_date",
    JOURNEY_TABLE: "event_timestamp",
    REVENUE_MART: "event_date",
    REPORT_MART: "report_date",
}


@dataclass(frozen=True)
class NotNull:
    """Not-null test that counts one failure per null in each column. All columns are checked in one pass."""

    model: str
    columns: tuple[str, ...]

    def failures(self, models: Models) -> DataFrame:
        """Return one row per column with ``test_name``, ``model``, ``column_name`` and ``failures``."""
        null_counts_df = models[self.model].agg(
            *aliased_columns(
                **{name: f"count_if({name} IS NULL)" for name in self.columns}
            )
        )
        labels = {"test_name": "'not_null'", "model": string_literals_sql(self.model)}
        return null_counts_df.select(
            stack_rows(
                {**labels, "column_name": string_literals_sql(name), "failures": name}
                for name in self.columns
            )
        )


@dataclass(frozen=True)
class ValueTest:
    """Base class for tests on a column's non-null values. Rows are pre-aggregated by value to avoid skew."""

    model: str
    column: str

    name = ""
    failure_count = "count(*)"

    def _offending(self, value_counts_df: DataFrame, models: Models) -> DataFrame:
        raise NotImplementedError

    def failing_values(self, models: Models) -> DataFrame:
        """Return each failing value with its row count and first-seen and last-seen timestamps."""
        timestamp_expr = f"cast({_TIME_COLUMNS[self.model]} AS timestamp_ntz)"
        value_counts_df = (
            models[self.model]
            .where(f"{self.column} IS NOT NULL")
            .groupBy(*aliased_columns(failing_value=self.column))
            .agg(
                *aliased_columns(
                    row_count="count(*)",
                    first_seen=f"min({timestamp_expr})",
                    last_seen=f"max({timestamp_expr})",
                )
            )
        )
        return self._offending(value_counts_df, models).selectExpr(
            f"{string_literals_sql(self.name)} AS test_name", "*"
        )

    def failures(self, models: Models) -> DataFrame:
        """Return a single row with ``test_name``, ``model``, ``column_name`` and ``failures``."""
        labels = aliased_columns(
            test_name=string_literals_sql(self.name),
            model=string_literals_sql(self.model),
            column_name=string_literals_sql(self.column),
        )
        return self.failing_values(models).select(
            *labels, *aliased_columns(failures=self.failure_count)
        )


@dataclass(frozen=True)
class Unique(ValueTest):
    """Uniqueness test that counts one failure per duplicated value."""

    name = "unique"

    def _offending(self, value_counts_df: DataFrame, models: Models) -> DataFrame:
        return value_counts_df.where("row_count > 1")


@dataclass(frozen=True)
class AcceptedValues(ValueTest):
    """Accepted-values test that counts one failure per distinct value not in ``accepted``."""

    accepted: tuple[str, ...]

    name = "accepted_values"

    def _offending(self, value_counts_df: DataFrame, models: Models) -> DataFrame:
        return value_counts_df.where(
            f"failing_value NOT IN ({string_literals_sql(*self.accepted)})"
        )


@dataclass(frozen=True)
class Relationship(ValueTest):
    """Referential integrity test that counts one failure per row whose key is missing from the parent model."""

    parent: str
    parent_column: str

    name = "relationships"
    failure_count = "coalesce(sum(row_count), 0)"

    def _offending(self, value_counts_df: DataFrame, models: Models) -> DataFrame:
        parent_keys_df = (
            models[self.parent]
            .selectExpr(f"{self.parent_column} AS failing_value")
            .distinct()
        )
        return value_counts_df.join(parent_keys_df, "failing_value", "left_anti")


SchemaTest = NotNull | ValueTest

DECLARED_TESTS: tuple[SchemaTest, ...] = (
    NotNull(EVENTS.name, ("session_id", "user_id", "channel", "event_timestamp")),
    AcceptedValues(EVENTS.name, "channel", CHANNELS),
    NotNull(CONVERSIONS.name, ("user_id", "order_value")),
    Unique(CONVERSIONS.name, "user_id"),
    Relationship(CONVERSIONS.name, "user_id", EVENTS.name, "user_id"),
    NotNull(SPEND.name, ("spend_date", "channel", "spend_usd")),
    NotNull(REVENUE_MART, ("event_date", "channel")),
    NotNull(REPORT_MART, ("report_date", "channel")),
)


@dataclass(frozen=True)
class ValidationResult:
    """The results of all tests, plus the rows for those that failed."""

    results: DataFrame
    failed: list[Row]

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not self.failed

    def __str__(self) -> str:
        failure_messages = [
            f"{row.test_name} on {row.model}.{row.column_name} ({row.failures})"
            for row in self.failed
        ]
        return (
            "All schema tests passed."
            if self.passed
            else f"Schema tests failed: {'; '.join(failure_messages)}."
        )


class ValidationError(Exception):
    """Raised when a data quality check fails in strict mode."""


def validate(
    models: Models, tests: Sequence[SchemaTest] = DECLARED_TESTS
) -> ValidationResult:
    """Run all tests in one Spark job. Failures are reported in the result and do not raise."""
    failures_df = reduce(DataFrame.union, (test.failures(models) for test in tests))
    results_df = failures_df.selectExpr("*", "failures = 0 AS passed")
    rows = results_df.collect()
    return ValidationResult(
        create_local_df(results_df.sparkSession, rows, results_df.schema),
        [row for row in rows if not row.passed],
    )


def run_schema_tests(
    spark: SparkSession,
    source: ModelSource,
    warehouse: Warehouse | str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the sixteen declared tests and return one result row per test.

    The overall result is logged. If ``strict`` is set, a failure raises :class:`ValidationError` instead, after all
    tests have run. With a ``warehouse``, the results are written to ``audit.test_results``.
    """
    validation = validate(Models.of(spark, source).sharing(REVENUE_MART))
    if warehouse is not None:
        Warehouse.of(spark, warehouse).save(
            AUDIT, TEST_RESULTS, validation.results, "The latest run of schema tests"
        )
    if strict and not validation.passed:
        raise ValidationError(str(validation))
    log.log(logging.INFO if validation.passed else logging.WARNING, "%s", validation)
    return validation.results


def failing_test_values(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return the values that fail uniqueness, accepted-values or relationship tests, so they can be fixed upstream."""
    models = Models.of(spark, source)
    failing_value_dfs = (
        test.failing_values(models)
        for test in DECLARED_TESTS
        if isinstance(test, ValueTest)
    )
    return reduce(DataFrame.union, failing_value_dfs)
