"""Rule-based hourly recommendations for sites and batteries, driven by the spot price."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from wattmill.functions.numeric import settled
from wattmill.functions.rules import first_match
from wattmill.functions.times import DAY, HOUR, floor_time
from wattmill.operators.neighbours import interpolate_from_neighbours
from wattmill.operators.projection import union_by_name
from wattmill.plans.consumption import hourly
from wattmill.plans.market import MarketRules

# Labels of the price signals, the actions and the consumption flags.
VERY_HIGH_PRICE = "PRIX_TRES_ELEVE"
HIGH_PRICE = "PRIX_ELEVE"
NORMAL_PRICE = "PRIX_NORMAL"
NO_ACTION = "Aucune action"
FULL_CUT = "Effacement max + Décharge batteries"
PARTIAL_CUT = "Effacement partiel"
CHARGE_EMPTY = "Charger (SOC bas)"
CHARGE_CHEAP = "Charger (prix bas)"
DISCHARGE_FULL = "Décharger (SOC haut)"
DISCHARGE_DEAR = "Décharger (prix élevé)"
HIGH_LOAD = "Consommation anormalement haute"
LOW_LOAD = "Consommation anormalement basse"
NORMAL_LOAD = "Normal"

BATTERY_KEY = ("battery_id", "site_id")
BATTERY_HOUR_KEY = (*BATTERY_KEY, "hour_start")


@dataclass(frozen=True)
class SiteContext:
    """Reference tables used to enrich hourly site data."""

    quotes: DataFrame
    maintenance: DataFrame
    weather: DataFrame
    sites: DataFrame


def filter_trusted_readings(raw_readings: DataFrame) -> DataFrame:
    """Keep raw readings with an OK sensor status, since only those may trigger an action."""
    return raw_readings.filter(col("sensor_status") == "OK")


def price_signal(
    price_col: str = "price_eur_mwh", rules: MarketRules = MarketRules()
) -> Column:
    """Classify a price as very high, high or normal; return null for a null price."""
    return first_match(
        (settled(price_col) >= rules.very_high_price, VERY_HIGH_PRICE),
        (settled(price_col) >= rules.high_price, HIGH_PRICE),
        (col(price_col).isNotNull(), NORMAL_PRICE),
    )


def _can_curtail() -> Column:
    return col("flexible") & ~col("in_maintenance")


def curtailment_action(signal: Column) -> Column:
    """Map a price signal to a site's curtailment action."""
    return first_match(
        (_can_curtail() & (signal == VERY_HIGH_PRICE), FULL_CUT),
        (_can_curtail() & (signal == HIGH_PRICE), PARTIAL_CUT),
        otherwise=NO_ACTION,
    )


def curtailment_gain(action: Column, rules: MarketRules) -> Column:
    """Compute the payment a site receives for a curtailment action."""
    payment = rules.curtailable_share * col("avg_mw") * col("curtailment_price_eur_mwh")
    return when(action == NO_ACTION, 0.0).otherwise(payment)


def _load_ratio() -> Column:
    return try_divide("avg_mw", "baseline_mw")


def load_flag(rules: MarketRules) -> Column:
    """Classify a site's load as high, low or normal relative to its baseline."""
    return first_match(
        (settled(_load_ratio()) > rules.high_load_ratio, HIGH_LOAD),
        (settled(_load_ratio()) < rules.low_load_ratio, LOW_LOAD),
        otherwise=NORMAL_LOAD,
    )


def battery_action(signal: Column, rules: MarketRules) -> Column:
    """Select a battery action; state-of-charge limits take precedence over the price signal."""
    soc = settled("avg_soc_pct")
    return first_match(
        (soc < rules.min_soc_pct, CHARGE_EMPTY),
        (soc > rules.max_soc_pct, DISCHARGE_FULL),
        (
            (soc > rules.sell_above_soc_pct) & (signal == VERY_HIGH_PRICE),
            DISCHARGE_DEAR,
        ),
        ((soc < rules.buy_below_soc_pct) & (signal == NORMAL_PRICE), CHARGE_CHEAP),
        otherwise=NO_ACTION,
    )


def discharge_gain(action: Column) -> Column:
    """Compute a battery's discharge revenue, or zero for any other action."""
    revenue = col("avg_power_mw") * col("price_eur_mwh")
    return when(action.isin(DISCHARGE_FULL, DISCHARGE_DEAR), revenue).otherwise(0.0)


def market_signals(
    quotes: DataFrame, hours: DataFrame, rules: MarketRules = MarketRules()
) -> DataFrame:
    """Return each market hour's mean and peak price signals with its total and curtailable load.

    The site `hours` must include the maintenance flag and the site attributes.
    """
    curtailable_mw = rules.curtailable_share * F.sum(
        when(_can_curtail(), col("avg_mw"))
    )
    hourly_loads = hours.groupBy("hour_start").agg(
        F.sum("avg_mw").alias("load_mw"), curtailable_mw.alias("curtailable_mw")
    )
    return (
        hourly.hourly_prices(quotes)
        .join(hourly_loads, "hour_start", "left")
        .fillna(0, ["load_mw", "curtailable_mw"])
        .withColumn("price_signal", price_signal("price_eur_mwh", rules))
        .withColumn("peak_signal", price_signal("max_price_eur_mwh", rules))
    )


def with_recommendation(
    hours: DataFrame,
    rules: MarketRules = MarketRules(),
    signal_on: str = "price_eur_mwh",
) -> DataFrame:
    """Add the price signal, the recommended curtailment action and its potential gain.

    `hours` must include prices, the maintenance flag and the site attributes. To react to spikes
    within the hour, set `signal_on` to `max_price_eur_mwh`.
    """
    return (
        hours.withColumn("price_signal", price_signal(signal_on, rules))
        .withColumn("recommended_action", curtailment_action(col("price_signal")))
        .withColumn(
            "potential_gain_eur", curtailment_gain(col("recommended_action"), rules)
        )
    )


def recommend_site_actions(
    hours: DataFrame,
    context: SiteContext,
    rules: MarketRules = MarketRules(),
    signal_on: str = "price_eur_mwh",
) -> DataFrame:
    """Recommend an action for each site hour and compare its load with the site's baseline."""
    return (
        hours.transform(hourly.with_maintenance, context.maintenance)
        .transform(hourly.with_sites, context.sites)
        .transform(hourly.with_prices, context.quotes)
        .transform(hourly.with_weather, context.weather)
        .transform(with_recommendation, rules, signal_on)
        .select(
            *hourly.SITE_HOUR_KEY,
            "avg_mw",
            "measurements",
            "price_eur_mwh",
            "temperature_c",
            "in_maintenance",
            "price_signal",
            "recommended_action",
            "potential_gain_eur",
            _load_ratio().alias("ratio_vs_baseline"),
            load_flag(rules).alias("consumption_flag"),
        )
    )


def site_alerts(recommendations: DataFrame) -> DataFrame:
    """Keep the site hours with a high price or an abnormal load."""
    is_high_price = col("price_signal").isin(HIGH_PRICE, VERY_HIGH_PRICE)
    return recommendations.filter(
        is_high_price | (col("consumption_flag") != NORMAL_LOAD)
    ).select(
        *hourly.SITE_HOUR_KEY,
        "avg_mw",
        "measurements",
        "price_signal",
        "consumption_flag",
        "recommended_action",
        "potential_gain_eur",
    )


def drop_null_battery_keys(readings: DataFrame) -> DataFrame:
    """Drop battery readings with a null timestamp, battery ID or site ID."""
    return readings.dropna(subset=["read_at", *BATTERY_KEY])


def aggregate_battery_hours(readings: DataFrame) -> DataFrame:
    """Aggregate readings by battery and hour; positive power means discharging."""
    hour_start = floor_time("read_at", HOUR).alias("hour_start")
    return (
        drop_null_battery_keys(readings)
        .groupBy(*BATTERY_KEY, hour_start)
        .agg(
            avg("soc_pct").alias("avg_soc_pct"),
            avg("power_mw").alias("avg_power_mw"),
            F.max(F.abs("power_mw")).alias("peak_power_mw"),
        )
    )


def interpolate_battery_gaps(readings: DataFrame) -> DataFrame:
    """Average state of charge and power per battery and timestamp, interpolating isolated nulls."""
    aggregations = {measure: avg(measure) for measure in ("soc_pct", "power_mw")}
    return interpolate_from_neighbours(
        drop_null_battery_keys(readings),
        BATTERY_KEY,
        "read_at",
        aggregations,
        max_span=HOUR,
        slice_length=DAY,
    )


def priced_battery_hours(readings: DataFrame, priced_hours: DataFrame) -> DataFrame:
    """Join hourly battery aggregates to site prices; the price is null if no site hour matches."""
    prices = priced_hours.select(*hourly.SITE_HOUR_KEY, "price_eur_mwh")
    return (
        aggregate_battery_hours(readings)
        .join(prices, list(hourly.SITE_HOUR_KEY), "left")
        .select(*BATTERY_HOUR_KEY, "avg_soc_pct", "avg_power_mw", "price_eur_mwh")
    )


def recommend_battery_actions(
    readings: DataFrame, priced_hours: DataFrame, rules: MarketRules = MarketRules()
) -> DataFrame:
    """Recommend an action for each battery hour based on its state of charge and site price."""
    return (
        priced_battery_hours(readings, priced_hours)
        .withColumn("price_signal", price_signal(rules=rules))
        .withColumn("battery_action", battery_action(col("price_signal"), rules))
        .withColumn("discharge_gain_eur", discharge_gain(col("battery_action")))
    )


def gain_summary(
    site_recommendations: DataFrame, battery_recommendations: DataFrame
) -> DataFrame:
    """Aggregate recommended curtailments by price signal and battery recommendations by action."""
    period_count = count("*").alias("period_count")
    curtailment_summary = (
        site_recommendations.filter(col("recommended_action") != NO_ACTION)
        .groupBy(lit("curtailment").alias("lever"), col("price_signal").alias("label"))
        .agg(period_count, F.sum("potential_gain_eur").alias("total_gain_eur"))
    )
    battery_summary = battery_recommendations.groupBy(
        lit("battery").alias("lever"), col("battery_action").alias("label")
    ).agg(
        period_count,
        avg("avg_soc_pct").alias("avg_soc_pct"),
        F.sum("discharge_gain_eur").alias("total_gain_eur"),
    )
    return union_by_name([battery_summary, curtailment_summary])
