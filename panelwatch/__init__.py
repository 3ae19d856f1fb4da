"""panelwatch: anomaly detection in cumulative reporting panels, on Spark.

Wide tables of cumulative counts (one row per reporting place, one column per
day) are reshaped into long per-entity daily panels, validated, differenced,
ranked, fenced by interquartile ranges and clustered with k-means. Every step
is a DataFrame transformation or a ``pyspark.ml`` stage, so Catalyst plans the
work and the cluster executes it.
"""

from panelwatch.sources.layouts import (
    GLOBAL_CONFIRMED,
    GLOBAL_DEATHS,
    REGIONAL_CONFIRMED,
    REGIONAL_DEATHS,
    WideLayout,
)
from panelwatch.sources.wide import WideTable, read_wide, load_tables

__all__ = [
    "GLOBAL_CONFIRMED",
    "GLOBAL_DEATHS",
    "REGIONAL_CONFIRMED",
    "REGIONAL_DEATHS",
    "WideLayout",
    "WideTable",
    "read_wide",
    "load_tables",
]
