"""Export the report as sorted CSV files, partitioned by month, for a dashboard tool.

Each export is written to a new folder in the store and becomes current only once it is complete, so the tool
never sees a partial export or stale files.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

from touchledger.functions.columns import aliased_columns
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import REPORT_SORT_COLUMNS
from touchledger.sources.store import Store
from touchledger.sources.warehouse import Warehouse, job_store

log = logging.getLogger(__name__)

EXPORTS = "exports"

_EXPORT_NAME = "dashboard_export"
_EXPORT_COLUMNS_KEY = "dashboard_export columns"
_ROWS_PER_FILE = 500_000

# RFC 4180 format: quotes are doubled, whitespace is preserved, null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default nullValue, Spark also reads empty strings as null. Names are lowercase, so none match this marker.
_UNUSED_NULL_MARKER = "NULL"
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "nullValue": _UNUSED_NULL_MARKER,
}


def write_export(store: Store, report_df: DataFrame) -> None:
    """Write the report partitioned by ``report_month``. Each partition is sorted when read in file name order."""
    export_df = report_df.selectExpr(
        "coalesce(date_format(report_date, 'yyyy-MM'), 'undated') AS report_month", "*"
    )
    writer = export_df.orderBy("report_month", *REPORT_SORT_COLUMNS).write.partitionBy(
        "report_month"
    )
    with store.transaction():
        folder = store.new_folder(_EXPORT_NAME)
        writer.options(maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS).csv(
            f"{store.path}/{folder}"
        )
        store.notes.update(
            {_EXPORT_NAME: folder, _EXPORT_COLUMNS_KEY: export_df.schema.json()}
        )


def get_current_export_path(store: Store) -> str:
    """Return the path of the latest complete export."""
    return f"{store.path}/{store.notes[_EXPORT_NAME]}"


def read_export(store: Store) -> DataFrame:
    """Read the current export, adding each row's position within its month as ``row_no``."""
    schema = StructType.fromJson(json.loads(store.notes[_EXPORT_COLUMNS_KEY]))
    reader = store.spark.read.schema(schema).options(**_CSV_READ_OPTIONS)
    # Spark never splits files in multiLine mode, so the IDs follow row order within each file.
    export_df = reader.csv(get_current_export_path(store), mode="FAILFAST").selectExpr(
        "*", "_metadata.file_name", "monotonically_increasing_id() AS place_in_file"
    )
    file_key = ("report_month", "file_name")
    row_offset_sql = (
        "sum(count(*)) OVER (PARTITION BY report_month ORDER BY file_name) - count(*)"
    )
    file_row_number = row_number().over(
        Window.partitionBy(*file_key).orderBy("place_in_file")
    )
    return (
        export_df.withColumn("place_in_file", file_row_number)
        .join(
            export_df.groupBy(*file_key).agg(
                *aliased_columns(in_earlier_files=row_offset_sql)
            ),
            list(file_key),
        )
        .selectExpr(
            "report_month",
            "in_earlier_files + place_in_file AS row_no",
            *schema.names[1:],
        )
    )


def export_dashboard_files(
    spark: SparkSession,
    source: ModelSource,
    store_dir: str | None = None,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Export the ROAS report as sorted CSV files partitioned by month, and return the rows read back from them.

    With a ``warehouse``, the CSV table ``exports.dashboard_export`` always points to the current export only.
    """
    warehouse = warehouse and Warehouse.of(spark, warehouse)
    store = job_store(spark, store_dir, warehouse)
    report_df = Models.of(spark, source).report
    write_export(store, report_df)
    if warehouse:
        description = "The main report as monthly CSV files"
        warehouse.publish_files(
            EXPORTS,
            _EXPORT_NAME,
            get_current_export_path(store),
            report_df.schema,
            description,
            "csv",
            _CSV_READ_OPTIONS,
        )
    log.info("Exported the report to %s.", get_current_export_path(store))
    return read_export(store)
