"""Dashboard reports over the monthly score.

``score`` below is the output of ``trauma_score`` (or, for the ``by_medic``
reports, of ``trauma_score(..., by_id=True)``).  Reports other than
``monthly_report`` and ``staff_exposure_history`` read only the monthly counts,
so ``monthly_counts`` can stand in for the score and spares the mean and rank.
Several reports read the score more than once; callers running many of them
should persist it or read the stored score.  The trailing-window reports take
``months=None`` for counts that hold the window only (``scores.window_counts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore.functions.names import full_name
from crewscore.operators.topk import top_distinct_values, top_rows

NAME = ("last_name", "first_name")


def preview(df: DataFrame, n: int = 5, order: list | None = None) -> DataFrame:
    """The first ``n`` rows; give ``order`` for a repeatable preview."""
    return (df.orderBy(*order) if order else df).limit(n)


def monthly_report(score: DataFrame) -> DataFrame:
    """Every score row without its month, ordered by category and count (descending).

    A person with equal counts in two months gives two equal rows; both stay.
    """
    return (score.select("last_name", "first_name", "category",
                         F.col("monthly_exposure_count").alias("total_exposure_count"),
                         "rank_in_category",
                         F.round("service_wide_avg", 1).alias("service_avg_for_category"))
            .orderBy("category", F.desc("total_exposure_count")))


def top_staff_by_category(score: DataFrame, k: int = 5) -> DataFrame:
    """All-time totals per person and category, keeping the top k distinct totals with ties."""
    totals = (score.groupBy(*NAME, "category")
              .agg(F.sum("monthly_exposure_count").cast("long").alias("total_exposure_count")))
    top = top_distinct_values(totals, ["category"], [F.desc("total_exposure_count")], k,
                              rank_col="rank_per_cat")
    return (top.select(*NAME, "category", "total_exposure_count", "rank_per_cat")
            .orderBy("category", "rank_per_cat"))


def staff_options(score: DataFrame) -> DataFrame:
    """Distinct ``"last, first"`` of everyone with an exposure."""
    return score.select(full_name().alias("full_name")).distinct()


def category_options(score: DataFrame) -> DataFrame:
    """Distinct categories present in the score."""
    return score.select("category").distinct()


def trailing_window(score: DataFrame, months: int | None = 3) -> DataFrame:
    """Score rows of the last ``months`` + 1 calendar months.

    The window ends at the latest month with any exposure (any person or category)
    and starts ``months`` calendar months before it.  The latest month is a scalar
    subquery, evaluated once on the cluster; an empty score gives no rows.
    """
    if months is None:
        return score
    if not 1 <= months <= 12:
        raise ValueError("months must be between 1 and 12")
    latest = score.agg(F.max("call_month")).scalar()
    return score.filter(F.col("call_month") >= F.add_months(latest, -months))


def window_totals(score: DataFrame, months: int | None = 3, by_id: bool = False) -> DataFrame:
    """Each person's exposures per category over the trailing window."""
    keys = ["category"] + (["medic_id"] if by_id else []) + list(NAME)
    return (trailing_window(score, months).groupBy(*keys)
            .agg(F.sum("monthly_exposure_count").cast("long").alias("total_exposures")))


def rolling_top(score: DataFrame, months: int | None = 3, k: int = 10) -> DataFrame:
    """The k people with most exposures per category in the window.

    ``rolling_avg`` is the window's sum, kept under the dashboard's name.  Ties at
    the cut are broken by last and then first name, so each category keeps
    min(k, its rows) rows.
    """
    order = [F.desc("total_exposures"), F.asc("last_name"), F.asc("first_name")]
    top = top_rows(window_totals(score, months), ["category"], order, k)
    return (top.select("category", *NAME, F.col("total_exposures").alias("rolling_avg"),
                       full_name().alias("full_name"))
            .orderBy("category", F.desc("rolling_avg"), "last_name", "first_name"))


def rolling_for_staff(score: DataFrame, name: str, months: int | None = 3) -> DataFrame:
    """One person's window totals per category, largest first; no limit, no zero rows.

    The window is fixed over everyone before the person is picked.
    """
    return (window_totals(score, months).filter(full_name() == F.lit(name))
            .select("category", *NAME, F.col("total_exposures").alias("rolling_avg"))
            .orderBy(F.desc("rolling_avg")))


def service_median(score: DataFrame, months: int | None = 3) -> DataFrame:
    """Exact median of people's window totals per category, labelled 'Service Median'.

    People without exposures in the category and window are left out.  Spark's
    exact median keeps a value -> frequency map per group, so its memory follows
    the number of distinct totals, not of people.
    """
    return (window_totals(score, months).groupBy("category")
            .agg(F.median("total_exposures").cast("double").alias("benchmark_value"))
            .withColumn("type", F.lit("Service Median")))


def service_median_approx(score: DataFrame, months: int | None = 3, accuracy: int = 10000) -> DataFrame:
    """Approximate median from a quantile sketch, within about n/accuracy ranks of the middle."""
    return (window_totals(score, months).groupBy("category")
            .agg(F.percentile_approx("total_exposures", 0.5, accuracy).cast("double")
                 .alias("benchmark_value"))
            .withColumn("type", F.lit("Service Median")))


def staff_vs_median(score: DataFrame, name: str, months: int | None = 3,
                    categories: DataFrame | None = None) -> DataFrame:
    """The service medians plus one person's window totals, typed by the person's name.

    The person gets 0.0 for every category of the whole score in which they have
    no window total; medians are not filled in for categories without window rows.
    A score that holds the window only needs the ``categories`` of all time beside it.
    """
    person = (window_totals(score, months).filter(full_name() == F.lit(name))
              .select("category", "total_exposures"))
    categories = category_options(score) if categories is None else categories
    person_rows = (categories.join(person, "category", "left")
                   .select("category",
                           F.coalesce(F.col("total_exposures").cast("double"), F.lit(0.0))
                           .alias("benchmark_value"),
                           F.lit(name).alias("type")))
    return service_median(score, months).unionByName(person_rows)


def service_total(score: DataFrame, months: int | None = 3) -> DataFrame:
    """The whole service's window sum per category, as the pseudo-person SERVICE, TOTAL."""
    return (trailing_window(score, months).groupBy("category")
            .agg(F.sum("monthly_exposure_count").cast("long").alias("rolling_avg"))
            .select("category", F.lit("SERVICE").alias("last_name"),
                    F.lit("TOTAL").alias("first_name"), "rolling_avg"))


def service_average(score: DataFrame, months: int | None = 3, by_id: bool = False) -> DataFrame:
    """The window sum per category divided by the people in it, as SERVICE, AVERAGE.

    As the dashboard defined it, people are counted by distinct surname;
    ``by_id=True`` (over the ID-keyed score) counts distinct staff IDs.
    """
    people = F.count_distinct("medic_id" if by_id else "last_name")
    return (trailing_window(score, months).groupBy("category")
            .agg((F.sum("monthly_exposure_count").cast("double") / people).alias("rolling_avg"))
            .select("category", F.lit("SERVICE").alias("last_name"),
                    F.lit("AVERAGE").alias("first_name"), "rolling_avg"))


def rolling_with_service(score: DataFrame, months: int | None = 3, k: int = 10) -> DataFrame:
    """The leaderboard stacked with the service total and average rows, values as doubles."""
    def as_double(df: DataFrame) -> DataFrame:
        return df.select("category", *NAME, F.col("rolling_avg").cast("double").alias("rolling_avg"))
    return (as_double(rolling_top(score, months, k))
            .unionByName(as_double(service_total(score, months)))
            .unionByName(as_double(service_average(score, months))))


def exposure_alerts(score: DataFrame, threshold: int, months: int | None = 3) -> DataFrame:
    """People whose window total in a category reaches ``threshold``: due a check-in."""
    return window_totals(score, months).filter(F.col("total_exposures") >= threshold)


def staff_exposure_history(score: DataFrame, name: str) -> DataFrame:
    """One person's full monthly history, with the service-wide mean and rank unchanged."""
    return score.filter(full_name() == F.lit(name))
