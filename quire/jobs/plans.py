"""Household planning jobs over the vault, meal log and plan requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.jobs import vault as J
from quire.operators.relational import keep_first
from quire.operators.ingest import write_documents
from quire.plans import groceries as G
from quire.plans import menu as M
from quire.plans import pacing as P
from quire.plans.checklists import grocery_documents
from quire.plans.starches import patch_starches, served_starches, with_texts
from quire.session import cut_lineage, fresh_path
from quire.sources import vault as V
from quire.sources.state import SavedTables
from quire.sources.tables import read_table, vault_notes

#: When planned weeks are saved to the meal log, unless the caller says otherwise.
AS_OF = "2026-07-01 00:00:00"


def meal_log(spark, root):
    """The weekly meal log, with the weeks that earlier runs have planned."""
    return SavedTables(spark, "meal-log").with_added("entries", read_table(spark, root, "meal_log"))


def requests(spark, root):
    """The weekly plan requests."""
    return read_table(spark, root, "plan_requests")


def latest_meal_entries(spark: SparkSession, root: str) -> DataFrame:
    """Each household's 26 newest meal-log entries."""
    return P.latest_entries(meal_log(spark, root), 26)


def first_entry_per_week(spark: SparkSession, root: str) -> DataFrame:
    """The first saved meal-log entry per household and week."""
    return P.first_entry_per_week(meal_log(spark, root))


def usage_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Use of each supplied protein in the latest 26 entries against its delivery schedule.

    The pacing table is written clustered by owner to a new path and returned as read back.
    """
    pacing = P.usage_pacing(meal_log(spark, root), J.supply(spark, root), J.depleted(spark, root))
    return spark.read.parquet(write_pacing(pacing, fresh_path(spark, "pacing")))


def write_pacing(pacing: DataFrame, path: str) -> str:
    """Write the pacing table clustered by owner, one sorted run per owner hash."""
    (pacing.repartition("owner_id").sortWithinPartitions("owner_id", "name")
     .write.mode("errorifexists").parquet(path))
    return path


def planning_slots(spark: SparkSession, root: str) -> DataFrame:
    """Each plan request's weekdays with busy nights, nights out removed, and the season."""
    return M.planning_slots(requests(spark, root))


class _Inputs:
    """The planning inputs of one job, each built once and shared by every step.

    Results that feed several branches (recipes, supply, pacing, eligible
    recipes, the plan) are checkpointed on first use, so the job's plan does
    not grow with every branch that reads them.
    """

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self._memo = {}

    def _get(self, name, make):
        if name not in self._memo:
            self._memo[name] = cut_lineage(make())
        return self._memo[name]

    @property
    def notes(self):
        """Parsed recipe notes (front matter and JSON), written once per job."""
        return self._get("parsed_recipes", lambda: V.parse_recipes(J.recipe_notes(self.spark, self.root)))

    @property
    def recipes(self):
        return self._get("recipes", lambda: V.recipe_catalog(self.notes))

    @property
    def supply(self):
        return self._get("supply", lambda: J.supply(self.spark, self.root))

    @property
    def depleted(self):
        return self._get("depleted", lambda: J.depleted(self.spark, self.root))

    @property
    def pantry(self):
        return self._get("pantry", lambda: J.pantry(self.spark, self.root))

    @property
    def log(self):
        return meal_log(self.spark, self.root)

    @property
    def requests(self):
        return requests(self.spark, self.root)

    @property
    def available(self):
        return V.available_supply(self.supply, self.depleted)

    @property
    def pacing(self):
        return self._get("pacing", lambda: P.usage_pacing(self.log, self.supply, self.depleted))

    @property
    def slots(self):
        return M.planning_slots(self.requests)

    @property
    def eligible(self):
        return self._get("eligible", lambda: M.eligible_recipes(self.requests, self.recipes, self.available,
                                                                self.log))

    def ranked(self):
        return M.rank_candidates(self.slots, self.eligible, self.pacing, self.requests)

    def plan(self):
        return self._get("plan", lambda: M.weekly_meal_plan(self.slots, self.ranked(), self.eligible,
                                                            self.pacing))

    def ingredients(self):
        return self._get("ingredients", lambda: V.recipe_ingredients(self.notes))

    def on_hand(self):
        return G.on_hand_names(self.supply, self.pantry)


def eligible_recipes(spark: SparkSession, root: str) -> DataFrame:
    """Each request's dinner recipes that are available, not eaten lately and not avoided."""
    return _Inputs(spark, root).eligible.select("request_id", "owner_id", "note_id", "meal", "protein")


def rank_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Score and rank of every eligible recipe for every planning slot."""
    return _Inputs(spark, root).ranked().select("request_id", "day_no", "note_id", "score", "rank")


def weekly_meal_plan(spark: SparkSession, root: str, confirmed_at: str = AS_OF) -> DataFrame:
    """Plan a week of dinners for every request and append the weeks to the meal log.

    The weeks are saved for later runs to find in the log; the files of the log that was read stay as they are. Every
    request's week becomes one entry of its household, stamped with ``confirmed_at``.
    """
    x = _Inputs(spark, root)
    plan = cut_lineage(_with_sides(x, x.plan()), "week-plan")
    weeks = x.requests.select("owner_id", "request_id", M.week_start().alias("week_of"))
    _save_weeks(x.log, P.week_entries(weeks, plan, P.last_entry(x.log), confirmed_at))
    return plan.select("request_id", "owner_id", "week_of", "day_no", "day", "date", "note_id", "meal", "protein", "effort", "tier")


def weekly_meal_plan_fixed(spark: SparkSession, root: str) -> DataFrame:
    """The week's dinners of :func:`weekly_meal_plan`, one row per request and planned day."""
    return weekly_meal_plan(spark, root).select("request_id", "day_no", "week_of", "note_id", "meal", "protein", "tier")


def _with_sides(x: _Inputs, plan: DataFrame) -> DataFrame:
    sides = M.assign_sides(plan, V.recipe_addins(x.notes), x.supply)
    return plan.join(sides.select("request_id", "day_no", "side"), ["request_id", "day_no"])


def _save_weeks(log: DataFrame, entries: DataFrame) -> None:
    """Add entries to the meal log that the next run reads; the log's own files stay as they are."""
    SavedTables(log.sparkSession, "meal-log").save(entries=entries.select(*log.columns))


def month_meal_plan(spark: SparkSession, root: str, n_weeks: int = 4, confirmed_at: str = AS_OF) -> DataFrame:
    """Plan consecutive weeks of dinners for every household, each knowing the ones before it.

    The wishes are those of the household's newest request, and the first week follows the last one in its
    meal log. Each planned week joins the log before the next is planned, so its meals aren't repeated and its
    proteins count as used. The rules look back 26 entries at most, so only those are carried from
    week to week; the whole log is read for them once, and the new entries are saved together, so that the next run goes on from them.
    """
    x = _Inputs(spark, root)
    last = cut_lineage(P.last_entry(x.log), "last-entries")
    asked = keep_first(x.requests, ["owner_id"], [F.desc("requested_at"), F.desc("request_id")]).join(last, "owner_id", "left")
    asked = cut_lineage(asked.withColumn("start_date", F.coalesce(F.next_day("last_week", "Mon"), M.week_start())).drop("top", "last_week"), "newest-requests")
    log = cut_lineage(P.latest_entries(x.log).drop("rn").join(asked.select("owner_id"), "owner_id", "left_semi"), "recent-meals")
    plans, entries = [], []
    for week in range(n_weeks):
        requests = asked.withColumn("start_date", F.date_add("start_date", 7 * week))
        slots = M.planning_slots(requests)
        pacing = cut_lineage(P.usage_pacing(log, x.supply, x.depleted), "pacing")
        eligible = cut_lineage(M.eligible_recipes(requests, x.recipes, x.available, log), "eligible")
        ranked = M.rank_candidates(slots, eligible, pacing, requests)
        plan = cut_lineage(_with_sides(x, M.weekly_meal_plan(slots, ranked, eligible, pacing)), "week-plan")
        weeks = requests.select("owner_id", "request_id", F.col("start_date").alias("week_of"))
        new = cut_lineage(P.week_entries(weeks, plan, last.withColumn("top", F.col("top") + week), confirmed_at), "week-entries")
        log = log.unionByName(new.select(*log.columns))
        plans.append(plan.withColumn("week_no", F.lit(week + 1)))
        entries.append(new)
    _save_weeks(x.log, reduce(DataFrame.unionByName, entries))
    return reduce(DataFrame.unionByName, plans).select("owner_id", "week_no", "day_no", "week_of", "note_id", "meal", "protein", "tier")


def assign_sides(spark: SparkSession, root: str) -> DataFrame:
    """Side vegetable, thaw list and rice note for every planned meal."""
    x = _Inputs(spark, root)
    return M.assign_sides(x.plan(), V.recipe_addins(x.notes), x.supply)


def _ingredients(spark, root):
    return V.recipe_ingredients(J.recipe_notes(spark, root))


def categorize_items(spark: SparkSession, root: str) -> DataFrame:
    """Store section of every recipe ingredient."""
    return G.categorize_items(_ingredients(spark, root))


def flag_substitutions(spark: SparkSession, root: str) -> DataFrame:
    """Gluten-free and dairy-free flags and display line of every recipe ingredient."""
    return G.flag_substitutions(_ingredients(spark, root))


def exclude_on_hand(spark: SparkSession, root: str) -> DataFrame:
    """Recipe ingredients left to buy after supplies and always-on-hand items."""
    on_hand = G.on_hand_names(J.supply(spark, root), J.pantry(spark, root))
    return G.exclude_on_hand(_ingredients(spark, root), on_hand)


def annotate_steps(spark: SparkSession, root: str) -> DataFrame:
    """Recipe steps with the amounts of the ingredients they mention."""
    return G.annotate_steps(V.recipe_steps(J.recipe_notes(spark, root)))


def shopping_list(spark: SparkSession, root: str) -> DataFrame:
    """Each request's shopping list by store section."""
    x = _Inputs(spark, root)
    return G.shopping_list(x.plan(), x.ingredients(), x.on_hand(), x.pantry)


def consolidate_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Each request's ingredients summed across meals in common units and whole packages."""
    x = _Inputs(spark, root)
    return G.consolidate_quantities(x.plan(), x.ingredients(), x.pantry, read_table(spark, root, "package_sizes"))


def shopping_list_fixed(spark: SparkSession, root: str) -> DataFrame:
    """What every planned week needs from the store, one row per line, with the recipe each ingredient is for."""
    x = _Inputs(spark, root)
    return G.shopping_lines(x.requests, x.plan(), x.ingredients(), x.on_hand(), x.pantry)


def shopping_packages(spark: SparkSession, root: str) -> DataFrame:
    """Whole packages to buy for every planned week, by each household's package sizes."""
    x = _Inputs(spark, root)
    return G.shopping_packages(x.plan(), x.ingredients(), x.on_hand(), x.pantry, read_table(spark, root, "package_sizes"))


def replace_table(spark: SparkSession, root: str, name: str = "meal_weeks",
                  comment: str = "first saved entry per household week") -> DataFrame:
    """Drop and recreate the ``meal_weeks`` catalog table from the first entry per week, with its comment."""
    from quire.operators.relational import replace_table as rt
    df = P.first_entry_per_week(meal_log(spark, root)).select("owner_id", "week_of", "entry_seq", "n_saved")
    return rt(spark, df, name, comment, fresh_path(spark, name))


def plan_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every request's plan laid out as meal, checklist and week page blocks."""
    x = _Inputs(spark, root)
    plan = x.plan()
    sides = M.assign_sides(plan, V.recipe_addins(x.notes), x.supply)
    shopping = G.shopping_list(plan, x.ingredients(), x.on_hand(), x.pantry)
    steps = G.annotate_steps(V.recipe_steps(x.notes))
    return G.plan_blocks(plan, sides, x.ingredients(), steps, shopping)


def update_recipe_starches(spark: SparkSession, root: str) -> DataFrame:
    """Recipes that now recommend the starch last served with them; the next vault notes are written to a new folder."""
    patched = cut_lineage(patch_starches(J.recipe_notes(spark, root), served_starches(meal_log(spark, root))), "patched-recipes")
    with_texts(vault_notes(spark, root), patched).write.parquet(fresh_path(spark, "vault-notes"))
    return patched


def grocery_list_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every planned week's shopping list as a Markdown checklist, each written as a file in its household's folder."""
    x = _Inputs(spark, root)
    lines = G.shopping_lines(x.requests, x.plan(), x.ingredients(), x.on_hand(), x.pantry)
    weeks = x.requests.select("request_id", "owner_id", "as_of", M.week_start().alias("week_of"))
    docs = cut_lineage(grocery_documents(weeks, x.plan(), lines, x.ingredients()), "grocery-lists")
    write_documents(docs.join(weeks, "request_id").select(F.col("owner_id").cast("string").alias("domain"), F.col("filename").alias("path"), "text"),
                    fresh_path(spark, "grocery-files"))
    return docs
