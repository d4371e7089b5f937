"""What-if analysis of how thresholds affect site and battery recommendations and their gains."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from wattmill.operators.projection import union_by_name
from wattmill.plans.flexibility import response
from wattmill.plans.market import STANDARD, MarketRules

# Maps each recommendation type to its (label, gain) columns.
Recommendations = dict[str, tuple[Column, Column]]


def compare_scenarios(
    site_hours: DataFrame,
    battery_hours: DataFrame,
    scenarios: Mapping[str, MarketRules],
) -> DataFrame:
    """Count hours and sum gains per scenario and label in a single pass over the input.

    `changed_count` counts the hours whose label differs from the `standard` scenario, which falls
    back to the default thresholds if not provided. `site_hours` must include prices, the
    maintenance flag and the site attributes; `battery_hours` must include the site price.
    """
    if not scenarios:
        raise ValueError("Give at least one scenario.")
    site_outcomes = _apply_scenarios(
        site_hours, _site_recommendation_columns, scenarios
    )
    battery_outcomes = _apply_scenarios(
        battery_hours, _battery_recommendation_columns, scenarios
    )
    return (
        union_by_name([site_outcomes, battery_outcomes])
        .groupBy("scenario", "advice_kind", "label")
        .agg(
            count("*").alias("period_count"),
            count_if("changed").alias("changed_count"),
            F.sum("gain").alias("total_gain_eur"),
        )
    )


def _site_recommendation_columns(rules: MarketRules) -> Recommendations:
    action = response.curtailment_action(response.price_signal(rules=rules))
    return {
        "recommended_action": (action, response.curtailment_gain(action, rules)),
        "consumption_flag": (response.load_flag(rules), lit(None)),
    }


def _battery_recommendation_columns(rules: MarketRules) -> Recommendations:
    action = response.battery_action(response.price_signal(rules=rules), rules)
    return {"battery_action": (action, response.discharge_gain(action))}


def _apply_scenarios(
    hours: DataFrame,
    recommend: Callable[[MarketRules], Recommendations],
    scenarios: Mapping[str, MarketRules],
) -> DataFrame:
    """Explode each hour by scenario, with thresholds as columns so the rules compile only once."""
    scenario_structs = [
        struct(
            lit(name).alias("scenario"),
            *[
                lit(float(value)).alias(threshold)
                for threshold, value in asdict(rules).items()
            ],
        )
        for name, rules in scenarios.items()
    ]
    column_rules = MarketRules(**{name: col(name) for name in asdict(MarketRules())})
    baseline = recommend(scenarios.get(STANDARD, MarketRules()))
    outcome_structs = [
        struct(
            lit(kind).alias("advice_kind"),
            label.alias("label"),
            (label != baseline[kind][0]).alias("changed"),
            gain.cast("double").alias("gain"),
        )
        for kind, (label, gain) in recommend(column_rules).items()
    ]
    scenario_hours = hours.select("*", inline(array(*scenario_structs)))
    return scenario_hours.select("scenario", inline(array(*outcome_structs)))
