"""Meal history and supply pacing.

The meal log is an append-only fact table keyed by (owner_id, entry_seq).
Rows with the same key are copies of one save, so de-duplicating on the key
is the same as de-duplicating whole rows and avoids comparing meal arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import strip

# Expected uses over 26 entries for each supply schedule; others count as 6.5.
SCHEDULE_EXPECTED_26W = {
    "Once a week": 19.5,
    "Twice a month": 9.75,
    "Once a month": 6.5,
    "Twice every 6 months": 3.25,
}
DEFAULT_EXPECTED = 6.5


def dedup_meal_log(meal_log: DataFrame) -> DataFrame:
    return meal_log.dropDuplicates(["owner_id", "entry_seq"])


def latest_entries(meal_log: DataFrame, n: int = 26) -> DataFrame:
    """Each owner's ``n`` newest entries by week_of, then entry_seq, descending.

    ``row_number() <= n`` over the owner window is planned as a
    WindowGroupLimit, which trims every partition to ``n`` rows per owner
    before the shuffle, so a household with a huge log cannot swamp one task.
    """
    w = Window.partitionBy("owner_id").orderBy(F.col("week_of").desc(), F.col("entry_seq").desc())
    return (dedup_meal_log(meal_log)
            .withColumn("rn", F.row_number().over(w))
            .filter(F.col("rn") <= n)
            .select("owner_id", "entry_seq", "week_of", F.col("rn").cast("int"), "meals"))


def first_entry_per_week(meal_log: DataFrame) -> DataFrame:
    """Order-preserving distinct: the first saved entry per owner and week.

    One aggregation: ``min_by`` keeps the lowest entry_seq's meals and the
    count of distinct entry_seq values is taken in the same pass.
    """
    d = dedup_meal_log(meal_log)
    return (d.groupBy("owner_id", "week_of")
            .agg(F.min("entry_seq").alias("entry_seq"),
                 F.count(F.lit(1)).alias("n_saved"),
                 F.min_by("meals", "entry_seq").alias("meals")))


def expected_uses(schedule):
    e = F.lit(DEFAULT_EXPECTED)
    expr = None
    for name, value in SCHEDULE_EXPECTED_26W.items():
        expr = (F.when(schedule == name, F.lit(value)) if expr is None
                else expr.when(schedule == name, F.lit(value)))
    return expr.otherwise(e)


def usage_pacing(meal_log: DataFrame, supply: DataFrame, depleted: DataFrame, n: int = 26) -> DataFrame:
    """Uses of each supplied protein in the latest ``n`` entries against its schedule.

    AHEAD above 1.2 times the expectation, BEHIND below 0.8 times, else
    ON_TRACK; the shown expectation is rounded half to even.
    """
    window = latest_entries(meal_log, n)
    uses = (window.select("owner_id", F.explode("meals").alias("m"))
            .select("owner_id", F.col("m.protein").alias("name"))
            .filter(F.col("name").isNotNull())
            .groupBy("owner_id", "name").agg(F.count(F.lit(1)).alias("actual_26w")))
    prot = supply.filter(F.col("kind") == "protein").select("owner_id", "name", "schedule")
    dep = depleted.select("owner_id", "name").distinct().withColumn("depleted", F.lit(True))
    exp = expected_uses(F.col("schedule"))
    actual = F.coalesce(F.col("actual_26w"), F.lit(0)).cast("long")
    status = (F.when(exp == 0, "ON_TRACK").when(actual > exp * 1.2, "AHEAD")
              .when(actual < exp * 0.8, "BEHIND").otherwise("ON_TRACK"))
    return (prot.join(uses, ["owner_id", "name"], "left")
            .join(dep, ["owner_id", "name"], "left")
            .select("owner_id", "name", "schedule",
                    F.bround(exp, 1).cast("double").alias("expected_26w"),
                    actual.alias("actual_26w"), status.alias("status"),
                    F.coalesce(F.col("depleted"), F.lit(False)).alias("depleted")))


def recent_titles(meal_log: DataFrame, n: int = 3) -> DataFrame:
    """Distinct meal titles (lower-cased, trimmed) of each owner's ``n`` newest entries."""
    return (latest_entries(meal_log, n)
            .select("owner_id", F.explode("meals").alias("m"))
            .select("owner_id", F.lower(strip(F.col("m.meal"))).alias("title"))
            .filter(F.col("title").isNotNull())
            .distinct())


def last_entry(meal_log: DataFrame) -> DataFrame:
    """Each owner's highest entry_seq, as ``top``, and latest week_of, as ``last_week``."""
    return meal_log.groupBy("owner_id").agg(F.max("entry_seq").alias("top"), F.max("week_of").alias("last_week"))


def week_entries(weeks: DataFrame, plan: DataFrame, last: DataFrame, confirmed_at: str) -> DataFrame:
    """Planned weeks as meal-log rows: one entry for each of ``weeks``, also where no meal was planned.

    ``weeks`` has (owner_id, request_id, week_of), ``plan`` the planned meals with their sides, and ``last``
    is from :func:`last_entry`: new entries continue each owner's numbers in order of week and request.
    """
    meal = F.struct("meal", "protein", "side", F.col("recommended_starch").alias("starch"))
    meals = plan.groupBy("request_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("day_no", meal.alias("m")))), lambda x: x["m"]).alias("meals"))
    none = F.array().cast(meals.schema["meals"].dataType.simpleString())
    order = Window.partitionBy("owner_id").orderBy("week_of", "request_id")
    return (weeks.join(meals, "request_id", "left").join(last, "owner_id", "left")
            .select("owner_id", (F.coalesce("top", F.lit(0)) + F.row_number().over(order)).cast("long").alias("entry_seq"), "week_of",
                    F.lit(confirmed_at).cast("timestamp_ntz").alias("confirmed_at"), F.coalesce("meals", none).alias("meals")))
