"""The country panel kept current from daily deliveries, and the pauses in it.

A delivery is a Parquet file with one day's cells of the wide table: ``date``,
``province_state``, ``country_region`` and ``confirmed``. The stream sums each
file per country and stores the sums under the number of its micro-batch. A
micro-batch that is repeated after a stop replaces what it stored before, and
of several deliveries of a day the latest counts, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwatch.operators.panel import add_daily

DELIVERY = "date date, province_state string, country_region string, confirmed bigint"
FILES_AT_ONCE = 500
#: Days without any change, after which a country counts as pausing.
PAUSE_DAYS = 14


def follow_deliveries(spark: SparkSession, folder: str, out: str, files_at_once: int = FILES_AT_ONCE) -> DataFrame:
    """Take in all deliveries in ``folder`` that are new since the last call, and return the panel.

    Everything is kept below ``out``: the stream's progress, the deliveries'
    totals, and the panel as the table ``daily_panel``.
    """

    def store(batch: DataFrame, number: int) -> None:
        by_file = batch.groupBy("date", F.col("country_region").alias("country"), "file").agg(F.sum("confirmed").alias("confirmed"))
        latest = by_file.groupBy("date", "country").agg(F.max_by("confirmed", "file").alias("confirmed"), F.max("file").alias("file"))
        latest.write.mode("overwrite").parquet(f"{out}/delivered_totals/batch={number}")

    name = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file")
    deliveries = spark.readStream.schema(DELIVERY).option("maxFilesPerTrigger", files_at_once).parquet(folder).select("*", name)
    stream = deliveries.writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/delivery_progress")
    stream.trigger(availableNow=True).start().awaitTermination()
    panel = delivered_panel(spark.read.parquet(f"{out}/delivered_totals"))
    panel.write.mode("overwrite").parquet(f"{out}/daily_panel")
    return spark.read.parquet(f"{out}/daily_panel")


def delivered_panel(totals: DataFrame) -> DataFrame:
    """country, date, confirmed and daily_cases; a day without any cell repeats the country's last total, 0 at the start."""
    latest = totals.groupBy("country", "date").agg(F.max_by("confirmed", "file").alias("confirmed"))
    so_far = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = latest.withColumn("confirmed", F.coalesce(F.last("confirmed", ignorenulls=True).over(so_far), F.lit(0).cast("bigint")))
    return add_daily(known, ["country"], {"confirmed": "daily_cases"})


def reporting_pauses(panel: DataFrame, least_days: int = PAUSE_DAYS) -> DataFrame:
    """Every long stretch of days on which a country's total, above 0, stayed that of the day before.

    ``backlog`` is the change on the day that ended the pause, negative for a
    correction, and null if the pause lasts up to the country's last date.
    """
    days = Window.partitionBy("country").orderBy("date")
    paused = F.coalesce((F.col("daily_cases") == 0) & (F.col("confirmed") > 0), F.lit(False))
    # Days of one pause share the number of other days before them.
    numbered = panel.withColumns({
        "_paused": paused,
        "_pause": F.sum(F.when(paused, 0).otherwise(1)).over(days),
        "_next": F.lead("daily_cases").over(days),
    })
    pauses = numbered.where("_paused").groupBy("country", "_pause").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"), F.max_by("_next", "date").alias("backlog")
    )
    return pauses.where(F.col("days") >= least_days).drop("_pause")
