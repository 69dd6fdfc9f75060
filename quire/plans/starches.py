"""Recipe notes patched by title: each recommends the starch that its household last served with the meal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import strip

KEY = "recommended_starch"
_PARTS = r"(?s)\A(.*?```json(?U)\s*\n)(.+?)(\n```.*)\z"


def _title(meal: Column) -> Column:
    return strip(F.lower(meal))


def served_starches(meal_log: DataFrame) -> DataFrame:
    """The starch each household last served with a meal: (owner_id, title, starch), titles trimmed and in lower case."""
    dishes = meal_log.select("owner_id", "week_of", "entry_seq", F.posexplode("meals").alias("place", "m"))
    return (dishes.filter((strip(F.col("m.meal")) != "") & (strip(F.col("m.starch")) != ""))
            .groupBy("owner_id", _title(F.col("m.meal")).alias("title"))
            .agg(F.max(F.struct("week_of", "entry_seq", "place", "m.starch")).alias("newest"))
            .select("owner_id", "title", F.col("newest.starch").alias("starch")))


def patch_starches(recipes: DataFrame, patches: DataFrame) -> DataFrame:
    """Recipe notes with the starch of ``patches`` (owner_id, title, starch): (note_id, old_starch, new_starch, text).

    A patch changes the household's first note, by path, whose JSON block has that meal: the block's recommended starch
    and every front-matter line for it. The rest of the note stays. Patches without such a note do nothing.
    """
    text = F.replace("text", F.lit("\r\n"), F.lit("\n"))
    notes = (recipes.select("note_id", "owner_id", "path", text.alias("text"))
             .withColumn("block", F.regexp_extract("text", _PARTS, 2)).withColumn("js", F.try_parse_json("block"))
             .filter(F.schema_of_variant("js").startswith("OBJECT"))
             .withColumn("title", _title(F.try_variant_get("js", "$.meal", "string"))))
    first = notes.groupBy("owner_id", "title").agg(F.min(F.struct("path", "note_id")).alias("first")).select("first.note_id")
    hit = notes.join(first, "note_id", "left_semi").join(patches, ["owner_id", "title"])

    starch = F.col("starch").cast("variant")
    fields = F.from_json("block", "map<string,variant>")
    changed = F.transform_values(fields, lambda k, v: F.when(k == KEY, starch).otherwise(v))
    block = F.to_json(F.when(F.map_contains_key(fields, KEY), changed).otherwise(F.map_concat(fields, F.create_map(F.lit(KEY), starch))))
    whole = F.concat(F.regexp_extract("text", _PARTS, 1), block, F.regexp_extract("text", _PARTS, 3))
    line = F.concat(F.lit(KEY + ": "), F.regexp_replace("starch", r"([\\$])", r"\\$1"))
    return hit.select("note_id", F.try_variant_get("js", f"$.{KEY}", "string").alias("old_starch"), F.col("starch").alias("new_starch"),
                      F.regexp_replace(whole, F.lit(rf"(?md)^{KEY}:.*$"), line).alias("text"))


def with_texts(notes: DataFrame, patched: DataFrame) -> DataFrame:
    """All notes, those in ``patched`` (note_id, text) with their new text."""
    new = patched.select("note_id", F.col("text").alias("_new"))
    return notes.join(new, "note_id", "left").withColumn("text", F.coalesce("_new", "text")).drop("_new")
