"""The published CSV form: the same rows and findings as from the tables, names unchanged."""

from panelwatch.plans.jobs import csv_report_job, report_job
from panelwatch.sources.published import store_published, write_published
from panelwatch.sources.wide import load_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_published_files_hold_the_same_rows(spark, data_root, workdir):
    stored = load_tables(spark, f"{data_root}/odd")
    write_published(stored, f"{workdir}/csv")
    published = load_tables(spark, f"{workdir}/csv")
    for name, table in stored.items():
        ids = ["province_state", "country_region"]
        assert rows(published[name].with_cells(*ids)) == rows(table.with_cells(*ids)), name


def test_names_come_back_unchanged(spark, tmp_path, workdir):
    """Made-up names that look like missing values, or have spaces and quotes."""
    names = ["NA", " outer ", 'say "x", y', "Åland"]
    for kind in ("confirmed", "deaths"):
        wide = spark.createDataFrame([(None, n, 1.0, None, i) for i, n in enumerate(names)], "province_state string, country_region string, lat double, lon double, d20210101 long")
        wide.write.parquet(f"{tmp_path}/global_{kind}.parquet")
        ids = "1L uid, 'a' iso2, 'b' iso3, 1 code3, 1.0D fips, 'c' admin2, ' NA' province_state, 'NA' country_region, 1.0D lat, 1.0D lon, 'k' combined_key"
        county = spark.sql(f"SELECT {ids}{', 5L population' if kind == 'deaths' else ''}, 7L d20210101")
        county.write.parquet(f"{tmp_path}/regional_{kind}.parquet")
    write_published(load_tables(spark, str(tmp_path)), f"{workdir}/csv")
    store_published(spark, f"{workdir}/csv", f"{workdir}/typed")
    typed = load_tables(spark, f"{workdir}/typed")
    assert sorted(r["country_region"] for r in typed["global_deaths"].df.collect()) == sorted(names)
    assert rows(typed["regional_deaths"].df.select("province_state", "country_region", "population")) == [(" NA", "NA", 5)]


def test_findings_equal_those_from_the_tables(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.01"
    assert rows(csv_report_job(spark, data_dir, f"{workdir}/a")) == rows(report_job(spark, data_dir, f"{workdir}/b"))
