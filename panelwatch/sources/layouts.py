"""Declared layouts of the four wide input tables.

Each layout names the id columns (everything else is a date column holding a
cumulative count), their Spark types, and the names the same columns carry in
the published CSV files, so that both storage forms read into one schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class WideLayout:
    """Id columns of a wide table, the measure its date cells hold, and the file it is published as."""

    name: str
    measure: str
    id_columns: tuple[tuple[str, T.DataType], ...]
    csv_names: dict[str, str] = field(default_factory=dict)
    published_as: str = ""

    @property
    def id_names(self) -> list[str]:
        return [name for name, _ in self.id_columns]

    def id_type(self, name: str) -> T.DataType:
        return dict(self.id_columns)[name]


_GLOBAL_IDS = (
    ("province_state", T.StringType()),
    ("country_region", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
)

# Header names of the id columns in the published global CSV files.
_GLOBAL_CSV = {
    "Province/State": "province_state",
    "Country/Region": "country_region",
    "Lat": "lat",
    "Long": "lon",
}

_REGIONAL_IDS = (
    ("uid", T.LongType()),
    ("iso2", T.StringType()),
    ("iso3", T.StringType()),
    ("code3", T.IntegerType()),
    ("fips", T.DoubleType()),
    ("admin2", T.StringType()),
    ("province_state", T.StringType()),
    ("country_region", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("combined_key", T.StringType()),
)

# Header names of the id columns in the published regional CSV files.
_REGIONAL_CSV = {
    "UID": "uid",
    "iso2": "iso2",
    "iso3": "iso3",
    "code3": "code3",
    "FIPS": "fips",
    "Admin2": "admin2",
    "Province_State": "province_state",
    "Country_Region": "country_region",
    "Lat": "lat",
    "Long_": "lon",
    "Combined_Key": "combined_key",
    "Population": "population",
}

GLOBAL_CONFIRMED = WideLayout("global_confirmed", "confirmed", _GLOBAL_IDS, _GLOBAL_CSV, "time_series_covid19_confirmed_global.csv")
GLOBAL_DEATHS = WideLayout("global_deaths", "deaths", _GLOBAL_IDS, _GLOBAL_CSV, "time_series_covid19_deaths_global.csv")
REGIONAL_CONFIRMED = WideLayout(
    "regional_confirmed", "confirmed", _REGIONAL_IDS, _REGIONAL_CSV, "time_series_covid19_confirmed_US.csv"
)
REGIONAL_DEATHS = WideLayout(
    "regional_deaths",
    "deaths",
    _REGIONAL_IDS + (("population", T.LongType()),),
    _REGIONAL_CSV,
    "time_series_covid19_deaths_US.csv",
)

LAYOUTS = {
    layout.name: layout
    for layout in (GLOBAL_CONFIRMED, GLOBAL_DEATHS, REGIONAL_CONFIRMED, REGIONAL_DEATHS)
}

# Entity keys of each kind of table after roll-up, as (source column, output name).
GLOBAL_KEYS = (("country_region", "country"),)
REGIONAL_KEYS = (("province_state", "state"), ("country_region", "country"))
