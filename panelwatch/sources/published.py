"""The published CSV form of the wide tables: own file names and headers, dates as month/day/year."""

from __future__ import annotations

from pyspark.sql import SparkSession

from panelwatch.sources.wide import WideTable, load_tables


def write_published(tables: dict[str, WideTable], folder: str) -> None:
    """Write each table under its published name; nulls become empty fields, and names keep their spaces."""
    for table in tables.values():
        published = {name: header for header, name in table.layout.csv_names.items()}
        published |= {c.header: f"{c.date.month}/{c.date.day}/{c.date:%y}" for c in table.headers}
        writer = table.df.toDF(*[published[c] for c in table.df.columns]).write.option("header", True).option("escape", '"')
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.csv(f"{folder}/{table.layout.published_as}")


def store_published(spark: SparkSession, folder: str, out: str) -> None:
    """Read the published files with their declared types, and store them as Parquet, which later steps read many times.

    Only empty fields are null: a place may be called NA, or have outer spaces.
    """
    for name, table in load_tables(spark, folder, null_value="", trim=False).items():
        table.df.write.parquet(f"{out}/{name}.parquet")
