"""Deliveries read as a stream: several at once, repeated, late, and after a stop."""

import datetime as dt

import pytest

from panelwatch.streaming import deliveries


def day(i):
    return dt.date(2021, 1, 1) + dt.timedelta(i)


def deliver(spark, folder, i, *cells):
    """One made-up file with the day's cells: (province, country, confirmed)."""
    rows = [(day(i), *cell) for cell in cells]
    spark.createDataFrame(rows, deliveries.DELIVERY).coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_panel_follows_the_deliveries(spark, workdir):
    incoming, out = f"{workdir}/incoming", f"{workdir}/out"
    deliver(spark, incoming, 0, ("n", "A", 5), ("s", "A", None), (None, "B", None))
    deliver(spark, incoming, 1, ("n", "A", 6), ("s", "A", 2), ("s", "A", 2), (None, "B", None))
    first = rows(deliveries.follow_deliveries(spark, incoming, out))
    assert first == [("A", day(0), 5, None), ("A", day(1), 10, 5), ("B", day(0), 0, None), ("B", day(1), 0, 0)]
    # The same day again, alone and together with the next; a day on which all cells are missing.
    deliver(spark, incoming, 1, ("n", "A", 6), ("s", "A", 2), ("s", "A", 2), (None, "B", None))
    assert rows(deliveries.follow_deliveries(spark, incoming, out)) == first
    deliver(spark, incoming, 2, ("n", "A", None), ("s", "A", None), (None, "B", 3))
    deliver(spark, incoming, 2, ("n", "A", None), ("s", "A", None), (None, "B", 3))
    second = first[:2] + [("A", day(2), 10, 0)] + first[2:] + [("B", day(2), 3, 3)]
    assert rows(deliveries.follow_deliveries(spark, incoming, out, files_at_once=1)) == second
    assert rows(deliveries.follow_deliveries(spark, incoming, out)) == second
    assert rows(spark.read.parquet(f"{out}/daily_panel")) == second
    # All files anew in a single batch give the same panel.
    assert rows(deliveries.follow_deliveries(spark, incoming, f"{workdir}/other")) == second


def test_a_stop_between_storing_and_noting_progress(spark, workdir, monkeypatch):
    """The batch is stored, but the stream ends before it is noted as done: it comes again under its number."""
    incoming, out = f"{workdir}/incoming", f"{workdir}/out"
    deliver(spark, incoming, 0, ("n", "A", 5))
    writer = type(spark.range(0).write)
    plain = writer.parquet

    def stop_after(self, path, **options):
        plain(self, path, **options)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(writer, "parquet", stop_after)
        with pytest.raises(Exception, match="stopped"):
            deliveries.follow_deliveries(spark, incoming, out)
    deliver(spark, incoming, 1, ("n", "A", 7))
    assert rows(deliveries.follow_deliveries(spark, incoming, out)) == [("A", day(0), 5, None), ("A", day(1), 7, 2)]


def test_pauses(spark):
    totals = {"A": [0] * 5 + [3] * 4 + [9] * 2 + [8] + [8] * 3, "B": [1, 2, 3, 4]}
    panel = [(c, day(i), n, n - values[i - 1] if i else None) for c, values in totals.items() for i, n in enumerate(values)]
    frame = spark.createDataFrame(panel, "country string, date date, confirmed long, daily_cases long")
    assert rows(deliveries.reporting_pauses(frame, 3)) == [("A", day(12), day(14), 3, None), ("A", day(6), day(8), 3, 6)]
