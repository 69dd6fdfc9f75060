"""Audio chunk streams: loudness and the silence stop point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.01
RUN = int(2.0 * 16000 / 1024)  # chunks in two seconds of silence


def rms(samples: Column) -> Column:
    """Root mean square of a float array, computed in double."""
    sq = F.aggregate(samples, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return F.when(F.size(samples) > 0, F.sqrt(sq / F.size(samples)))


def chunk_levels(chunks: DataFrame) -> DataFrame:
    """One row per (stream_id, seq): the first delivery by captured_at, with its rms.

    The rms is computed before de-duplication, so only small rows are shuffled.
    """
    lv = chunks.select("stream_id", "seq", "captured_at", rms(F.col("samples")).alias("rms"))
    return (lv.groupBy("stream_id", "seq")
            .agg(F.min_by("rms", "captured_at").alias("rms"), F.min("captured_at").alias("captured_at")))


def silence_cutoff(chunks: DataFrame, threshold: float = THRESHOLD, run: int = RUN, block: int = 4096) -> DataFrame:
    """Where each stream stops: the chunk completing ``run`` consecutive quiet chunks.

    Present chunks are walked in seq order (gaps skipped); the stop chunk is
    kept. n_kept counts chunks up to the stop, or all when the stream never stops.

    A stream is cut into blocks of ``block`` seq numbers, so that many tasks share a long one. Each block is summed up by its
    size, its first quiet chunks, its last loud chunk and its own first stop; one row per block then joins runs across blocks.
    """
    loud = ~F.coalesce(F.col("rms") < threshold, F.lit(False))
    levels = chunk_levels(chunks).select("stream_id", "seq", loud.alias("loud"), F.floor(F.col("seq") / block).alias("block"))
    walk = Window.partitionBy("stream_id", "block").orderBy("seq")
    walked = (levels.withColumn("n", F.row_number().over(walk))
              .withColumn("loud_n", F.coalesce(F.max(F.when(F.col("loud"), F.col("n"))).over(walk), F.lit(0))))
    blocks = walked.groupBy("stream_id", "block").agg(
        F.max("n").alias("size"), F.max("loud_n").alias("loud_n"),
        F.sort_array(F.collect_list(F.when((F.col("loud_n") == 0) & (F.col("n") < run), F.col("seq")))).alias("lead"),
        F.min(F.when(F.col("n") - F.col("loud_n") == run, F.struct("n", "seq"))).alias("own"))

    earlier = Window.partitionBy("stream_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .withColumn("loud_at", F.when(F.col("loud_n") > 0, F.col("before") + F.col("loud_n"))))
    quiet_before = F.col("before") - F.coalesce(F.max("loud_at").over(earlier), F.lit(0))
    blocks = blocks.withColumn("missing", (run - quiet_before).cast("int"))
    joined = F.get("lead", F.col("missing") - 1)
    stop = (F.when(joined.isNotNull(), F.struct((F.col("before") + F.col("missing")).alias("n"), joined.alias("seq")))
            .when(F.col("own").isNotNull(), F.struct((F.col("before") + F.col("own.n")).alias("n"), F.col("own.seq").alias("seq"))))
    return (blocks.withColumn("stop", stop).groupBy("stream_id").agg(F.min("stop").alias("stop"), F.sum("size").alias("size"))
            .select("stream_id", F.col("stop.seq").cast("long").alias("stop_seq"), F.coalesce("stop.n", "size").cast("long").alias("n_kept")))
