"""Bundles: metadata and tables that are written and replaced atomically. Used to persist models.

The tables are written to a new directory. A single-row ``header`` table, committed last, points to that directory
and holds the metadata, so an interrupted write never leaves a mix of the old and new bundles.
"""

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from halfstar.session import map_concurrently
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.tables import read_table, write_table

HEADER = "header"

_HEADER_SCHEMA = (
    "figures string, folder string, tables array<struct<name: string, schema: string>>"
)


def write_bundle(
    spark: SparkSession,
    path: str,
    metadata: Mapping[str, Any],
    tables: Mapping[str, DataFrame],
) -> None:
    """Write ``metadata`` (as JSON) and the named ``tables`` under ``path``."""
    tables_dir = f"tables-{uuid.uuid4().hex}"
    map_concurrently(
        spark,
        lambda name: tables[name].write.parquet(f"{path}/{tables_dir}/{name}"),
        tables,
    )
    schemas = [(name, df.schema.toDDL()) for name, df in tables.items()]
    write_table(
        create_local_dataframe(
            spark, [(json.dumps(metadata), tables_dir, schemas)], _HEADER_SCHEMA
        ),
        f"{path}/{HEADER}",
    )


def read_bundle(
    spark: SparkSession, path: str
) -> tuple[dict[str, Any], dict[str, DataFrame]]:
    """Read the metadata and tables of the latest bundle under ``path``, preserving table order."""
    header = read_table(spark, f"{path}/{HEADER}").first()
    tables = {
        name: spark.read.schema(ddl).parquet(f"{path}/{header.folder}/{name}")
        for name, ddl in header.tables
    }
    return json.loads(header.figures), tables


def build_pointer_header(spark: SparkSession, path: str, subdir: str) -> DataFrame:
    """Build a `HEADER` table that, once written under ``path``, points readers to the bundle in its ``subdir``."""
    return read_table(spark, f"{path}/{subdir}/{HEADER}").withColumn(
        "folder", concat(lit(f"{subdir}/"), "folder")
    )
