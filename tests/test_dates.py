import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelwatch.functions.dates import header_date, header_date_col

CASES = {
    "1/22/20": dt.date(2020, 1, 22),
    "1/22/2020": dt.date(2020, 1, 22),
    "1/22/69": dt.date(1969, 1, 22),
    "12/31/68": dt.date(2068, 12, 31),
    "2/30/20": None,
    "d20200122": dt.date(2020, 1, 22),
    "d20230230": None,
    "d2020012": None,
    "Lat": None,
    "": None,
}


def test_header_date_cases():
    for text, expected in CASES.items():
        assert header_date(text) == expected, text


def test_spark_rule_matches_driver_rule(spark):
    rows = [(t,) for t in CASES]
    got = dict(spark.createDataFrame(rows, "h string").select("h", header_date_col(F.col("h")).alias("d")).collect())
    assert got == CASES


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(0, 2100)), min_size=1, max_size=20))
def test_spark_and_driver_agree_on_random_headers(spark, parts):
    headers = []
    for m, d, y in parts:
        headers += [f"{m}/{d}/{y % 100:02d}", f"{m}/{d}/{y:04d}", f"d{y:04d}{m:02d}{d:02d}"]
    got = dict(
        spark.createDataFrame([(h,) for h in headers], "h string")
        .select("h", header_date_col(F.col("h")).alias("d"))
        .collect()
    )
    assert got == {h: header_date(h) for h in headers}
