"""Household income scenarios: monthly metrics and comparison with the first scenario.

Money stays in decimals: every formula is evaluated in exact decimal
arithmetic and rounded half-up to cents once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rates and fixed amounts; the four tax rates sum to 0.25.
DEFAULT_RATES = {
    "tax_rates": [0.10, 0.0765, 0.05, 0.0235],
    "insurance_per_cheque": "100.00",
    "retirement_a": "0.05",
    "retirement_b": "0.05",
    "giving": "0.10",
    "gifts": "50.00",
    "pay_periods_a": 24,
}
METRICS = ["gross", "taxes", "insurance", "retirement", "net", "giving", "gifts", "remainder"]


def _dec(x) -> F.Column:
    return F.lit(str(x)).cast("decimal(20,6)")


def latest_scenarios(scenarios: DataFrame) -> DataFrame:
    """Per (owner_id, seq), the row with the latest created_at (ties: lowest name)."""
    return (scenarios.groupBy("owner_id", "seq")
            .agg(F.min_by(F.struct("name", "salary_a", "salary_b", "extra_a", "extra_b", "pay_periods_b"),
                          F.struct(-F.unix_micros("created_at"), F.col("name"))).alias("r"))
            .select("owner_id", "seq", "r.*"))


def scenario_metrics(scenarios: DataFrame, rates: dict | None = None) -> DataFrame:
    """Monthly gross, taxes, insurance, retirement, net, giving, gifts and remainder per scenario.

    Every amount is first formed exactly as a yearly decimal (cents times
    rates), then divided by 12 at a scale of 13 digits and rounded half-up to
    cents once, so no intermediate rounding can move the final cent.
    """
    r = dict(DEFAULT_RATES, **(rates or {}))
    s = latest_scenarios(scenarios)
    tax = _dec(round(sum(float(x) for x in r["tax_rates"]), 6))
    total_a = F.col("salary_a") + F.col("extra_a")
    total_b = F.coalesce(F.col("salary_b"), F.lit(0).cast("decimal(18,2)")) + F.col("extra_b")
    yearly = total_a + total_b
    taxes_y = yearly * tax
    insurance_y = _dec(r["insurance_per_cheque"]) * F.col("pay_periods_b")
    retirement_y = total_a * _dec(r["retirement_a"]) + total_b * _dec(r["retirement_b"])
    net_y = yearly - taxes_y - insurance_y - retirement_y
    giving_y = yearly * _dec(r["giving"])
    gifts_y = _dec(r["gifts"]) * 12
    remainder_y = net_y - giving_y - gifts_y

    def monthly(c):
        return F.round(c.cast("decimal(28,10)") / F.lit(12), 2).cast("decimal(18,2)")

    return s.select("owner_id", "seq", "name", F.round(yearly, 2).cast("decimal(18,2)").alias("yearly_gross"),
                    monthly(yearly).alias("gross"), monthly(taxes_y).alias("taxes"),
                    monthly(insurance_y).alias("insurance"), monthly(retirement_y).alias("retirement"),
                    monthly(net_y).alias("net"), monthly(giving_y).alias("giving"), monthly(gifts_y).alias("gifts"),
                    monthly(remainder_y).alias("remainder"),
                    F.lit(r["pay_periods_a"]).cast("int").alias("pay_periods_a"),
                    F.col("pay_periods_b").cast("int").alias("pay_periods_b"))


def compare_scenarios(metrics: DataFrame) -> DataFrame:
    """Metrics as rows with each scenario's difference from the owner's first scenario.

    An owner with a single scenario gets null differences.
    """
    long = metrics.select("owner_id", "seq", "name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("m")) \
        .select("owner_id", "seq", "name", "m.metric", "m.value")
    w = Window.partitionBy("owner_id", "metric")
    out = (long.withColumn("_first", F.min("seq").over(w)).withColumn("_n", F.count(F.lit(1)).over(w))
           .withColumn("baseline", F.max(F.when(F.col("seq") == F.col("_first"), F.col("value"))).over(w)))
    diff = F.when(F.col("_n") > 1, (F.col("value") - F.col("baseline")).cast("decimal(18,2)"))
    return out.select("owner_id", "seq", "name", "metric", "value", "baseline", diff.alias("difference"))
