"""The catalog as CSV files for other tools, and back again without a changed value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_folder
from tallyframe.sources.csv_files import read_csv_by_header, write_csv
from tallyframe.sources.tables import read_table

CATALOG_SCHEMA = {
    "product_id": "bigint", "product_name": "string", "category": "string", "list_price": "bigint",
    "attrs": "string", "updated_at": "timestamp", "deleted": "boolean",
}


def export_catalog(products: DataFrame, path: str) -> None:
    """Write all catalog versions as CSV files with a header, replacing what ``path`` held."""
    write_csv(products.select(*CATALOG_SCHEMA), path)


def import_catalog(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Catalog versions from CSV files, columns found by name. A value that isn't of its type is an error."""
    texts = read_csv_by_header(spark, paths, list(CATALOG_SCHEMA))
    return texts.select(*[F.col(name).cast(kind).alias(name) for name, kind in CATALOG_SCHEMA.items()])


def catalog_csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the catalog change log and read the files back."""
    folder = fresh_folder(spark, "catalog-csv")
    export_catalog(read_table(spark, tables_dir, "products"), folder)
    return import_catalog(spark, folder)
