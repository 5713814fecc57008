"""Data dictionary with a description and profiling statistics for each published column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from touchledger.functions.columns import string_literals_sql, stack_rows
from touchledger.models.lineage import (
    JOURNEY_TABLE,
    MODEL_NAMES,
    REVENUE_MART,
    Models,
    ModelSource,
)
from touchledger.sources.glossary import COLUMN_DESCRIPTIONS


def _column_profile_exprs(model: str, field: StructField) -> dict[str, str]:
    name = field.name
    sketch = f"hll_sketch_agg(xxhash64({name})) FILTER (WHERE {name} IS NOT NULL)"
    return {
        "model": string_literals_sql(model),
        "column_name": string_literals_sql(name),
        "data_type": string_literals_sql(field.dataType.simpleString()),
        "meaning": string_literals_sql(COLUMN_DESCRIPTIONS.get(name, "")),
        "row_count": "count(*)",
        "null_rows": f"count(*) - count({name})",
        "approx_distinct": f"least(hll_sketch_estimate({sketch}), count({name}))",
        "min_value": f"string(min({name}))",
        "max_value": f"string(max({name}))",
    }


def profile_model_columns(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Profile every column of the six models: description, null count, min/max and approximate distinct count.

    Each model is scanned once for all its columns, and only one small partial aggregate per task is shuffled.
    """
    models = Models.of(spark, source).sharing(JOURNEY_TABLE).sharing(REVENUE_MART)
    profiles = [
        models[model].agg(
            stack_rows(
                _column_profile_exprs(model, field) for field in models[model].schema
            )
        )
        for model in MODEL_NAMES
    ]
    return reduce(DataFrame.union, profiles)
