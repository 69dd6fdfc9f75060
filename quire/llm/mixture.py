"""Mix sources of text towards target weights without repeating any source too often.

Capped water-filling: the budget is shared by weight; a source whose share is
more than it can give at the most epochs allowed stays at that cap, and what
it leaves is shared again among the others, until none is above its cap. Every
document is then repeated whole as often as its source's rate says, and the
fraction left over takes documents in a seeded random order until the source's
target is met, the last of them in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage

#: Parts that each source's random order is cut into, so that only one part of it is ever sorted.
ORDER_PARTS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str) -> Column:
    """Number of words: runs of characters other than space and 0x09 to 0x0D. Null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: list[dict], budget: float, epochs: float) -> dict[str | None, float]:
    """The target of each source, given dicts with source, size and weight.

    Sources without size or weight get 0. If all reach their caps, the budget is not met in full.
    """
    targets = {s["source"]: 0.0 for s in sources}
    free = [s for s in sources if s["size"] > 0 and s["weight"] > 0]
    while free:
        total = sum(s["weight"] for s in free)
        above = [s for s in free if budget * s["weight"] / total > epochs * s["size"]]
        if not above:
            return targets | {s["source"]: budget * s["weight"] / total for s in free}
        for s in above:
            targets[s["source"]] = float(epochs * s["size"])
            budget -= epochs * s["size"]
        free = [s for s in free if s not in above]
    return targets


def _order(key: str | Column, seed: int) -> tuple[Column, Column]:
    """A row's place in its source's random order, and the part of the order that holds it."""
    place = F.xxhash64(F.lit(seed), key)
    return place, F.pmod(F.shiftrightunsigned(place, 40), F.lit(ORDER_PARTS))


def plan_mixture(df: DataFrame, key: str | Column, source: str, size: Column, weights: list[float],
                 share: float, epochs: float, seed: int = 17) -> DataFrame:
    """One row per source: source, source_size, target, whole, cut_part, cut_place, cut_words, cut_size.

    Sources take ``weights`` in turn, in code point order with null last, and share ``share`` times the size
    of all. ``whole`` is how often each of its documents is taken in full; documents before the cut in the
    random order are taken once more, and ``cut_words`` are taken of the ``cut_size`` words at the cut.
    The number of sources must fit the driver's memory; nothing else is gathered there.
    """
    place, part = _order(key, seed)
    sized = cut_lineage(df.select(F.col(source).alias("source"), size.alias("size"), part.alias("part"), place.alias("place")), "sizes")
    parts = cut_lineage(sized.groupBy("source", "part").agg(F.sum("size").alias("size")), "order-parts")
    sums = sorted((r.asDict() for r in parts.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                  key=lambda r: (r["source"] is None, r["source"] or ""))
    for i, r in enumerate(sums):
        r["weight"] = weights[i % len(weights)]
    targets = fill_targets(sums, share * sum(r["size"] for r in sums), epochs)
    rows = []
    for r in sums:
        target = targets[r["source"]]
        whole, extra = divmod(round(target), r["size"]) if r["size"] else (0, 0)
        rows.append((r["source"], r["size"], target, whole, extra))
    spark = df.sparkSession
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, whole long, extra long")
    until = Window.partitionBy("source").orderBy("part")
    # the part of the order in which the extra words run out, and there the document
    parts = (parts.withColumn("upto", F.sum("size").over(until)).join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
             .filter((F.col("upto") > F.col("extra")) & (F.col("upto") - F.col("size") <= F.col("extra")))
             .select("source", "part", (F.col("extra") - F.col("upto") + F.col("size")).alias("left")))
    at = (sized.alias("a").join(parts.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.part") == F.col("b.part")))
          .groupBy("a.source", "a.part", "place", "left").agg(F.sum("a.size").alias("size")))
    within = Window.partitionBy("source").orderBy("place")
    cuts = (at.withColumn("upto", F.sum("size").over(within)).filter((F.col("upto") > F.col("left")) & (F.col("upto") - F.col("size") <= F.col("left")))
            .select(F.col("source").alias("s"), F.col("part").alias("cut_part"), F.col("place").alias("cut_place"),
                    (F.col("left") - F.col("upto") + F.col("size")).alias("cut_words"), F.col("size").alias("cut_size")))
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "extra")


def mix_sources(df: DataFrame, key: str | Column, source: str, size: Column, weights: list[float],
                share: float, epochs: float, seed: int = 17, whole: bool = False) -> DataFrame:
    """``df`` with size, source_size, target and taken: how many of its words the mixture takes, repeats counted.

    See :func:`plan_mixture` for the parameters. No document gives more than ``epochs`` times its size,
    rounded up to whole repetitions, and each source gives its target to within a word per document at the
    cut. Rows of equal key share a place in the order, and share what is taken there in proportion. With
    ``whole`` no document is taken in part: those at the cut are taken if at least half of them is wanted. A null
    source is a source of its own; empty and null texts give nothing; an empty table stays empty. Columns of
    ``df`` named like the four new ones are replaced.
    """
    place, part = _order(key, seed)
    plan = plan_mixture(df, key, source, size, weights, share, epochs, seed)
    plan = cut_lineage(plan.select(*(F.col(c).alias(f"_{c}") for c in plan.columns)), "mixture")
    rows = df.withColumns({"_size": size, "_place": place, "_part": part})
    # a source without a cut meets its target with whole repetitions
    later = F.col("_cut_part").isNull() | (F.col("_part") > F.col("_cut_part")) | ((F.col("_part") == F.col("_cut_part")) & (F.col("_place") > F.col("_cut_place")))
    here = (F.col("_part") == F.col("_cut_part")) & (F.col("_place") == F.col("_cut_place"))
    cut = F.when(2 * F.col("_cut_words") >= F.col("_cut_size"), F.col("_size")).otherwise(0) if whole else F.floor(F.col("_size") * F.col("_cut_words") / F.col("_cut_size"))
    extra = F.when(later, 0).when(here, cut).otherwise(F.col("_size"))
    new = {"size": F.col("_size"), "source_size": F.col("_source_size"), "target": F.col("_target"),
           "taken": (F.col("_whole") * F.col("_size") + extra).cast("long")}
    names = [c for c in df.columns if c not in new]
    return (rows.join(plan, rows[source].eqNullSafe(plan["_source"]))
            .select(*names, *(v.alias(k) for k, v in new.items())))


def repeat_documents(mixed: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The mixture's documents: each as often as it is taken, and once more with only the words still wanted.

    The words of such a part are joined by single spaces. Documents without words stay as they are.
    """
    full = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    left = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    part = F.array_join(F.slice(F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+"), 1, F.col("_left")), " ")
    copies = F.concat(F.array_repeat(F.lit(0), full), F.filter(F.array(left), lambda n: n > 0))
    rows = mixed.withColumn("_left", F.explode(copies))
    return rows.select(*(F.when(F.col("_left") > 0, part).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in columns))
