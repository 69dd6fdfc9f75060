"""Generic table operators: duplicates, ranks, order-preserving distinct, catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key occurs more than once, with the count (null keys group together).

    The counts come from a partial aggregate joined back on the key (null-safe),
    not a window, so a key with many rows is counted map-side.
    """
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("dupcnt")).filter(F.col("dupcnt") > 1)
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "dupcnt"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return df.join(counts, cond, "inner").select(*df.columns, "dupcnt")


def bucketed_number(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                    fn: str = "row_number", name: str = "rn") -> DataFrame:
    """``row_number`` or ``rank`` over ``order`` within ``keys`` (all rows when empty).

    ``bucket`` must be monotone in ``order``. Rows are numbered inside
    (keys, bucket) and shifted by the count of rows of the key in earlier
    buckets, read from a small per-bucket count table. The result equals the
    plain window function, but no single task holds a whole key.
    """
    x = df.withColumn("_b", bucket)
    counts = x.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    wo = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_n").over(wo), F.lit(0)))
               .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_b").alias("_kb"), "_off"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col("_b").eqNullSafe(F.col("_kb"))]
    wr = Window.partitionBy(*keys, "_b").orderBy(*order)
    f = F.row_number() if fn == "row_number" else F.rank()
    return (x.join(offsets, cond)
            .withColumn(name, (f.over(wr) + F.col("_off")).cast("long"))
            .drop("_b", "_off", "_kb", *[f"_k{i}" for i in range(len(keys))]))


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Order-preserving distinct: the first row per key by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def latest_n(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows per key by ``order``, numbered ``rn`` from 1.

    Planned as a window group limit, which trims each partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rn", F.row_number().over(w).cast("int")).filter(F.col("rn") <= n)


def table_dictionary(spark: SparkSession, tables: dict[str, DataFrame], owners: dict[str, str]) -> DataFrame:
    """A data-dictionary table (owner, table_name, column_name) from DataFrame schemas."""
    rows = [(owners[t], t, f.name) for t, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, "owner string, table_name string, column_name string")


def column_search(dictionary: DataFrame, schemas: list[str]) -> DataFrame:
    """Distinct columns of the chosen schemas, ordered by owner, table and column."""
    d = (dictionary.filter(F.col("owner").isin(schemas))
         .select("owner", "table_name", "column_name").distinct())
    w = Window.partitionBy("owner").orderBy("table_name", "column_name")
    first = d.groupBy("owner").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.orderBy("owner").rowsBetween(Window.unboundedPreceding, -1)
    off = first.withColumn("_off", F.coalesce(F.sum("_n").over(wo), F.lit(0))).drop("_n")
    return (d.join(off, "owner")
            .withColumn("rn", (F.row_number().over(w) + F.col("_off")).cast("int"))
            .select("owner", "table_name", "column_name", "rn"))


def outcome_counts(decisions: DataFrame, keys: list[str], outcome: str) -> DataFrame:
    """Rows per key and outcome."""
    return decisions.groupBy(*keys, outcome).agg(F.count(F.lit(1)).alias("n"))


def replace_table(spark: SparkSession, df: DataFrame, name: str, comment: str, path: str) -> DataFrame:
    """Drop ``name`` if it exists, recreate it from ``df`` at ``path`` and set its comment.

    Returns the table as read back from the catalog.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.option("path", path).saveAsTable(name)
    escaped = comment.replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {name} IS '{escaped}'")
    return spark.table(name)


def ordered_concat(df: DataFrame, keys: list[str], order: list[str], text: str, sep: str = "\n\n",
                   header: str | None = None) -> DataFrame:
    """Join each group's texts in ``order`` with ``sep``, each optionally preceded by its header line.

    Used to assemble a document from its sections, a bundle of lessons or a
    transcript from its segments. Each group becomes one row, so a group is
    as large as the document it assembles.
    """
    part = F.concat_ws("\n", F.col(header), F.col(text)) if header else F.col(text)
    parts = F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], part.alias("_t"))))
    return df.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda x: x["_t"]), sep).alias("text"))
