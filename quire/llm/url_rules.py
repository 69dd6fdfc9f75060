"""Judge URLs by a list of host and path rules, of which the longest that fits wins.

A URL fits a rule if some end of its host and some start of its path spell the
rule, so each URL has a few keys to look up. A blocked Bloom filter of the
rules lets through the keys that may be rules, and an exact hash join with the
rules removes the false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.bloom import possible_members
from quire.session import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case, and the path after it. Both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(F.col(url), F.instr(url, "://") + 3, F.length(url)))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.translate(part("^([^/?#]*)"), _UPPER, _LOWER), part("^[^/?#]*([^?#]*)")


def judge_urls(df: DataFrame, url: str, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``df`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the URL's path starts
    with the rule's; of those that fit, the longest wins, and of equally long ones that with the longer
    host. A rule listed with several verdicts takes the last in alphabetical order, so block before allow.
    Where no rule fits, also for null URLs, ``rule`` is null and the verdict is ``otherwise``. Columns of
    ``df`` named like the four new ones are replaced; repeated rows each get their verdict.
    """
    rules = cut_lineage(rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
                        .select("verdict", F.length("host").alias("host_length"), F.length("path").alias("path_length"), F.concat("host", "path").alias("key")), "rules")
    lengths = [r[0] for r in rules.select("path_length").distinct().collect()]
    host, path = host_and_path(url)
    new = ["host", "path", "rule", "verdict"]
    rows = df.withColumns({"_host": host, "_path": path}).drop(*new)

    labels = F.split("_host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    keys = (rows.select("_host", "_path").distinct().withColumn("labels", labels).withColumn("end", F.explode(ends))
            .withColumn("n", F.explode(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("_path"))))
            .select("_host", "_path", F.concat("end", F.expr("substring(_path, 1, n)")).alias("key")))
    found = (possible_members(keys, rules, "key").join(rules, "key").groupBy("_host", "_path")
             .agg(F.max(F.struct(F.length("key").alias("n"), "host_length", "key", "verdict")).alias("best")))
    found = cut_lineage(found.select("_host", "_path", F.col("best.key").alias("rule"), F.col("best.verdict").alias("verdict")), "verdicts")
    return (rows.join(found, ["_host", "_path"], "left")
            .select(*(c for c in df.columns if c not in new), F.col("_host").alias("host"), F.col("_path").alias("path"),
                    "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")))
