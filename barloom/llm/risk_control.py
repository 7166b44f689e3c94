"""Calibrate cutoffs that bound each stratum's false rejection rate at a given confidence level.

Implements Learn then Test (Angelopoulos et al., 2021). The null hypothesis is that a cutoff exceeds
its false rejection budget. A cutoff is certified if an exact binomial test on the labelled holdout
set rejects that hypothesis. A rule's p-values increase with strictness, so its cutoffs form a
fixed-sequence test that needs no correction; a Bonferroni correction covers the rules and strata.
The allowed rate is split equally across rules, so any combination of certified cutoffs satisfies it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    get,
    greatest,
    log,
    log1p,
    posexplode,
    struct,
    when,
    zip_with,
)

from barloom.llm.expressions import nested_literal, indices
from barloom.sources.scratch import settle

# Rules score documents from 0 to this level. Documents that score above a cutoff are rejected.
TOP_LEVEL = 100


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"] + log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        )
        log_ratio = -F.abs(log_term - acc["sum"])
        log_sum = greatest(log_term, acc["sum"]) + log1p(exp(log_ratio))
        return struct(log_term.alias("term"), log_sum.alias("sum"))

    log_prob_zero = trials * math.log1p(-rate)
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("sum"))
    return aggregate(indices(successes), initial, add_term, lambda acc: exp(acc["sum"]))


def exceeds_cutoffs(
    stratum: Column, levels: Column, cutoffs: list[list[int]]
) -> Column:
    """Return one boolean per rule, true where the level exceeds the stratum's cutoff."""
    stratum_cutoffs = get(nested_literal(cutoffs, "array<array<int>>"), stratum)
    return zip_with(levels, stratum_cutoffs, lambda level, cutoff: level > cutoff)


def certify_cutoffs(
    holdout: DataFrame, n_strata: int, n_rules: int, max_rate: float, confidence: float
) -> DataFrame:
    """Return each certified (``stratum``, ``rule``, ``cutoff``) with its counts and ``p_value``.

    ``holdout`` must have a ``stratum`` index, a boolean ``good`` label and per-rule ``levels``.
    """
    rate_per_rule = max_rate / n_rules
    within_budget = col("good_rejected") <= col("n_good") * rate_per_rule
    p_value = when(
        within_budget, binomial_cdf(col("good_rejected"), col("n_good"), rate_per_rule)
    )
    tested = _count_rejections(holdout).withColumn("p_value", p_value)
    return tested.filter(col("p_value") <= (1 - confidence) / (n_strata * n_rules))


def choose_cutoffs(
    holdout: DataFrame, n_strata: int, n_rules: int, max_rate: float, confidence: float
) -> list[list[int]]:
    """Greedily select a cutoff for each stratum and rule; ``TOP_LEVEL`` disables the rule.

    Each iteration adds the certified cutoff that maximizes bad minus good rejections among the
    remaining documents, breaking ties by the most lenient cutoff. Redundant rules therefore stay
    disabled, as do all rules in a stratum with too few labels.
    """
    if not (0 < max_rate < 1 and 0 < confidence < 1):
        raise ValueError("max_rate and confidence must lie between 0 and 1")
    join_keys = ["stratum", "rule", "cutoff"]
    certified = settle(
        certify_cutoffs(holdout, n_strata, n_rules, max_rate, confidence).select(
            join_keys
        )
    )
    gain = col("bad_rejected") - col("good_rejected")
    cutoffs = [[TOP_LEVEL] * n_rules for _ in range(n_strata)]
    while True:
        failed = exceeds_cutoffs(col("stratum"), col("levels"), cutoffs)
        candidates = _count_rejections(holdout.filter(~array_contains(failed, True)))
        # Safe to broadcast: there are at most strata x rules x levels certified cutoffs.
        eligible = candidates.join(broadcast(certified), join_keys, "semi").filter(
            gain > 0
        )
        best = eligible.groupBy("stratum").agg(
            F.max(struct(gain, "cutoff", (-col("rule")).alias("order"), "rule")).alias(
                "best"
            )
        )
        updates = best.select("stratum", "best.rule", "best.cutoff").collect()
        if not updates:
            return cutoffs
        for stratum, rule, cutoff in updates:
            cutoffs[stratum][rule] = cutoff


def _count_rejections(holdout: DataFrame) -> DataFrame:
    """Count good and bad rejections per stratum and rule, with a cutoff just below each observed level."""
    scores = holdout.select(
        "stratum", "good", posexplode("levels").alias("rule", "level")
    )
    histogram = scores.groupBy("stratum", "rule", "level").agg(
        count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    )
    rule_window = Window.partitionBy("stratum", "rule")
    cumulative_window = rule_window.orderBy(desc("level"))
    return histogram.select(
        "stratum",
        "rule",
        (col("level") - 1).alias("cutoff"),
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(cumulative_window).alias("good_rejected"),
        F.sum("bad").over(cumulative_window).alias("bad_rejected"),
    )
