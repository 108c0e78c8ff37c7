"""Each medic's all-time exposures beside the service's mean, median and mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _service_stats(totals: DataFrame, *group: str) -> DataFrame:
    return totals.groupBy(*group).agg(
        F.avg("total_exposures").alias("service_mean"),
        F.median("total_exposures").cast("double").alias("service_median"),
        F.mode("total_exposures", deterministic=True).cast("long").alias("service_mode"),
    )


def category_vs_service(exposures: DataFrame) -> DataFrame:
    """Per medic and category: distinct calls, with the category's mean, median and mode.

    The statistics cover medics with at least one exposure in the category.  The
    mode is the smallest of equally frequent totals.  The statistics table has one
    row per category, so it is broadcast back.
    """
    totals = (exposures.groupBy("medic_id", "last_name", "first_name", "category")
              .agg(F.count_distinct("call_id").alias("total_exposures")))
    stats = _service_stats(totals, "category")
    return (totals.join(F.broadcast(stats), "category")
            .select("medic_id", "last_name", "first_name", "category", "total_exposures",
                    "service_mean", "service_median", "service_mode"))


def overall_vs_service(exposures: DataFrame) -> DataFrame:
    """Per medic: distinct calls over all categories, with the service's mean, median and mode.

    A call matching several categories counts once per medic.  The three service
    figures are one scalar subquery, computed once on the cluster.
    """
    totals = (exposures.groupBy("medic_id", "last_name", "first_name")
              .agg(F.count_distinct("call_id").alias("total_exposures")))
    stats = _service_stats(totals).select(F.struct("*").alias("s")).scalar()
    return totals.select("medic_id", "last_name", "first_name", "total_exposures",
                         stats.getField("service_mean").alias("service_mean"),
                         stats.getField("service_median").alias("service_median"),
                         stats.getField("service_mode").alias("service_mode"))
