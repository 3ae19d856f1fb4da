"""Per-entity features for clustering, from a daily panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwatch.functions.measures import MIN_CONFIRMED, ratio
from panelwatch.session import shared_dir

# The seven clustering features, in order.
FEATURES = (
    "confirmed",
    "deaths",
    "max_daily_cases",
    "sd_daily_cases",
    "negative_case_corrections",
    "death_case_ratio",
    "death_case_percent",
)
# Features replaced by ln(x + 1) before standardizing.
LOGGED = ("confirmed", "deaths", "max_daily_cases")


def _history_aggs() -> list:
    return [
        F.max("daily_cases").alias("max_daily_cases"),
        F.stddev_samp("daily_cases").alias("sd_daily_cases"),
        F.count_if(F.col("daily_cases") < 0).alias("negative_case_corrections"),
    ]


def daily_features(panel: DataFrame, key: str = "country") -> DataFrame:
    """Peak daily cases, their sample deviation and the count of downward corrections, per entity.

    The panel is already partitioned by entity, so this aggregate adds no shuffle.
    """
    return panel.groupBy(key).agg(*_history_aggs())


def entity_features(
    panel: DataFrame, key: str | Sequence[str] = "country", min_confirmed: int = MIN_CONFIRMED
) -> DataFrame:
    """The seven raw features of each eligible entity (``key``: one column or several).

    Latest totals are the entity's values on the panel's last date, history
    features are taken over all dates; entities with both measures and at
    least ``min_confirmed`` cases are kept. Both come from one aggregate per
    entity over a single build of the panel: the panel holds one row per
    (entity, date), so the values at an entity's own last date are its
    ``max_by`` over date, and an entity has a row on the panel's last date
    exactly when its own last date is that date. The per-entity frame (one
    row per entity) is checkpointed to the shared folder, so the panel's last
    date, the largest per-entity last date, is read from it instead of
    rebuilding the panel from the wide inputs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    per = panel.groupBy(*keys).agg(
        F.max("date").alias("_last"),
        F.max_by("confirmed", "date").alias("confirmed"),
        F.max_by("deaths", "date").alias("deaths"),
        *_history_aggs(),
    )
    shared_dir(panel.sparkSession)
    per = per.checkpoint(eager=True)
    panel_last = per.agg(F.max("_last")).scalar()
    kept = per.where(
        (F.col("_last") == panel_last)
        & F.col("confirmed").isNotNull()
        & F.col("deaths").isNotNull()
        & (F.col("confirmed") >= min_confirmed)
    )
    with_ratio = kept.withColumn("death_case_ratio", ratio("deaths", "confirmed")).withColumn(
        "death_case_percent", F.col("death_case_ratio") * F.lit(100.0)
    )
    return with_ratio.select(*keys, *FEATURES)
