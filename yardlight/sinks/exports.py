"""Exports for users and tools that do not use this library."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame

from yardlight.sinks.table import Table

log = logging.getLogger(__name__)


def export_csv(df: DataFrame, output_dir: str, as_of: datetime) -> str:
    """Write CSV with a header to a new subfolder named for the run time, and return its path.

    Earlier exports are retained. The export is complete once the subfolder contains Spark's ``_SUCCESS`` file.
    """
    path = f"{output_dir}/{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    log.info("exported %s", path)
    return path


def register_catalog_table(table: Table, name: str) -> None:
    """Register a single-folder table as the external catalog table ``name`` for SQL clients.

    Updating the location is an atomic catalog operation, so SQL clients also see either the old or the new version.
    """
    (folder,) = table.folders
    spark = table.spark
    location = table.location_of(folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {{location}}", location=location)
    else:
        spark.catalog.createTable(name, location, "parquet", table.read().schema)
    log.info("%s now shows %s", name, location)


def register_catalog_view(table: Table, name: str) -> None:
    """Register the current version of an upsert table as the catalog view ``name`` for SQL clients.

    The view embeds the table's merge rule and folder list, so it returns one row per key without this library.
    """
    parquet_source = f"parquet.`{table.location_of('')}/{{{','.join(table.folders)}}}`"
    subquery = f"(SELECT {', '.join(table.parts().columns)} FROM {parquet_source})"
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS {table.notes['merge_rule'].format(rows=subquery)}"
    )
    log.info("%s now shows %s", name, table.path)
