"""Profit-maximising curtailment and battery schedules for given hourly prices.

The rules in `response` evaluate one hour at a time. A schedule can reserve a site's limited
curtailments and a battery's charge for the most profitable hours. Assets are assumed to be price
takers, so optimising each one independently also yields the optimal portfolio schedule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pandas_udf,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from wattmill.functions.numeric import settled
from wattmill.functions.rules import first_match
from wattmill.functions.times import HOUR, interval_index
from wattmill.operators.ordering import top_n_per_group
from wattmill.plans.flexibility.response import BATTERY_KEY
from wattmill.plans.market import MarketRules
from wattmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Upper bound on a plausible battery power (MW) or capacity (MWh).
_MAX_SIZE = 1e6


@dataclass(frozen=True)
class BatteryModel:
    """State-of-charge (SOC) limits, and default specs for batteries missing from the asset registry.

    By default, a battery's cells sustain its peak observed power for `storage_hours`. SOC is
    discretised in steps of `step_pct`. A finer grid only helps when an hour at rated power is not
    a whole number of steps, which can happen for registered batteries.
    """

    storage_hours: float = 4
    one_way_efficiency: float = 0.95
    min_soc_pct: float = MarketRules.min_soc_pct
    max_soc_pct: float = MarketRules.max_soc_pct
    step_pct: float = 5

    @property
    def top_level(self) -> int:
        """Return the number of steps between the minimum and maximum SOC."""
        return int((self.max_soc_pct - self.min_soc_pct) // self.step_pct)


def optimise_charge_levels(
    prices: Sequence[np.ndarray], batteries: pd.DataFrame, max_level: int
) -> list[np.ndarray]:
    """Find each battery's optimal charge level after every hour, ending at its initial level.

    Uses backward dynamic programming, vectorised over a batch of batteries. Ties go to the
    smallest level change to limit battery wear. `batteries` holds the initial level (`opening`),
    the `efficiency`, and the maximum levels charged (`rise`) and discharged (`fall`) per hour.
    """
    initial_level = batteries["opening"].to_numpy()
    efficiency, max_charge, max_discharge = (
        batteries[["efficiency", "rise", "fall"]].to_numpy().T[:, :, None]
    )
    lengths = np.array([len(series) for series in prices])
    padded_prices = np.zeros((len(prices), lengths.max()))
    padded_prices[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(prices)

    levels = np.arange(max_level + 1)
    max_delta = int(max(max_charge.max(), max_discharge.max()))
    deltas = np.array(sorted(range(-max_delta, max_delta + 1), key=abs))
    energy_sold = -deltas * np.where(deltas < 0, efficiency, 1 / efficiency)
    rate_penalty = np.where(
        (deltas > max_charge) | (-deltas > max_discharge), -np.inf, 0
    )
    target_levels = (levels[:, None] + deltas).clip(0, max_level)
    bounds_penalty = np.where(target_levels == levels[:, None] + deltas, 0, -np.inf)

    value = np.where(levels == initial_level[:, None], 0, -np.inf)
    next_level = np.empty(
        (lengths.max(), *value.shape), dtype=np.min_scalar_type(max_level)
    )
    for hour in reversed(range(lengths.max())):
        action_values = (
            value[:, target_levels]
            + bounds_penalty
            + (padded_prices[:, hour, None] * energy_sold + rate_penalty)[:, None]
        )
        next_level[hour] = target_levels[levels, action_values.argmax(axis=2)]
        value = np.where(hour < lengths[:, None], action_values.max(axis=2), value)

    path = np.empty(padded_prices.shape, dtype=np.int32)
    level = initial_level
    for hour in range(lengths.max()):
        level = path[:, hour] = next_level[hour, np.arange(len(prices)), level]
    return [row[:length] for row, length in zip(path, lengths, strict=True)]


def _with_battery_specs(
    batteries: DataFrame, model: BatteryModel, assets: DataFrame | None
) -> DataFrame:
    """Add capacity, efficiency and rate limits from valid `assets` values, falling back to `model`."""
    capacity = power = efficiency = lit(None).cast("double")
    if assets is not None:
        spec_struct = struct("capacity_mwh", "rated_power_mw", "efficiency_pct").alias(
            "entry"
        )
        battery_specs = assets.where("asset_kind = 'battery'").select(
            "asset_id", spec_struct
        )
        batteries = batteries.join(
            battery_specs.toDF("battery_id", "entry"), "battery_id", "left"
        )
        capacity, power, efficiency = (
            when((value > 0) & (value <= upper_bound), value)
            for value, upper_bound in [
                (col("entry.capacity_mwh"), _MAX_SIZE),
                (col("entry.rated_power_mw"), _MAX_SIZE),
                (col("entry.efficiency_pct") / 100, 1),
            ]
        )
    observed_mw = when(col("observed_mw") > 0, col("observed_mw"))
    efficiency = coalesce(efficiency, lit(model.one_way_efficiency))
    capacity = coalesce(capacity, model.storage_hours * coalesce(power, observed_mw))

    def to_levels_per_hour(registered_mw: Column) -> Column:
        c_rate = coalesce(registered_mw, observed_mw) / capacity
        return floor(
            least(settled(100 * c_rate / model.step_pct), lit(model.top_level))
        )

    # Rated power applies at the grid connection, so less of it reaches the cells when charging.
    max_charge = to_levels_per_hour(power * efficiency)
    max_discharge = to_levels_per_hour(power / efficiency)
    return batteries.where(coalesce(power, observed_mw).isNotNull()).withColumns(
        {
            "capacity": capacity,
            "efficiency": efficiency,
            "rise": max_charge,
            "fall": max_discharge,
        }
    )


def plan_batteries(
    hours: DataFrame,
    model: BatteryModel = BatteryModel(),
    assets: DataFrame | None = None,
) -> DataFrame:
    """Schedule each battery over all its `hours` that have a price and are not in maintenance.

    A schedule ends at the battery's first observed SOC, so it cannot profit from simply draining
    the battery. The row count per battery is bounded by the number of hours in the period.
    """
    max_level = model.top_level

    @pandas_udf("array<int>")
    def optimise_levels_udf(prices: pd.Series, batteries: pd.DataFrame) -> pd.Series:
        return pd.Series(optimise_charge_levels(prices.tolist(), batteries, max_level))

    soc_observed_at = when(col("avg_soc_pct").isNotNull(), col("hour_start"))
    first_soc = min_by("avg_soc_pct", soc_observed_at)
    nearest_level = F.round((first_soc - model.min_soc_pct) / model.step_pct)
    is_available = expr("price_eur_mwh IS NOT NULL AND NOT in_maintenance")
    priced_hour = when(is_available, struct("hour_start", "price_eur_mwh"))
    battery_params = struct("opening", "efficiency", "rise", "fall")
    schedules = (
        hours.groupBy(*BATTERY_KEY)
        .agg(
            least(greatest(nearest_level, lit(0)), lit(max_level))
            .cast("int")
            .alias("opening"),
            F.max("peak_power_mw").alias("observed_mw"),
            sort_array(collect_list(priced_hour)).alias("hours"),
        )
        .where("size(hours) > 0")
        .transform(_with_battery_specs, model, assets)
        .withColumn("after", optimise_levels_udf("hours.price_eur_mwh", battery_params))
        .withColumn(
            "before", expr("slice(array_prepend(after, opening), 1, size(after))")
        )
    )

    level_delta = col("after") - col("before")
    stored_mwh = level_delta * (model.step_pct / 100) * col("capacity")
    energy_mwh = first_match(
        (level_delta > 0, -stored_mwh / col("efficiency")),
        (level_delta < 0, -stored_mwh * col("efficiency")),
        otherwise=0.0,
    )
    action = first_match(
        (level_delta > 0, "charge"), (level_delta < 0, "discharge"), otherwise="hold"
    )
    return schedules.select(
        *BATTERY_KEY,
        "capacity",
        "efficiency",
        inline(arrays_zip("hours", "before", "after")),
    ).select(
        lit("battery").alias("lever"),
        col("battery_id").alias("asset_id"),
        "site_id",
        "hours.hour_start",
        "hours.price_eur_mwh",
        action.alias("action"),
        energy_mwh.alias("energy_mwh"),
        (col("after") * float(model.step_pct) + model.min_soc_pct).alias("soc_pct"),
        (energy_mwh * col("hours.price_eur_mwh")).alias("gain_eur"),
    )


def plan_curtailments(
    curtailable_hours: DataFrame, max_hours_per_day: int | None = None
) -> DataFrame:
    """Curtail in profitable hours outside maintenance, optionally only the top N per site and day."""
    curtailments = curtailable_hours.where(
        ~col("in_maintenance") & (col("potential_gain_eur") > 0)
    )
    if max_hours_per_day is not None:
        order_by = [settled("potential_gain_eur").desc(), "hour_start"]
        candidates = curtailments.withColumn("day", to_date("hour_start"))
        curtailments = top_n_per_group(
            candidates, "choice", order_by, max_hours_per_day, ["site_id", "day"]
        )
    return curtailments.select(
        lit("curtailment").alias("lever"),
        col("site_id").alias("asset_id"),
        "site_id",
        "hour_start",
        "price_eur_mwh",
        lit("cut").alias("action"),
        col("curtailment_potential_mw").alias("energy_mwh"),
        col("potential_gain_eur").alias("gain_eur"),
    )


def best_cuts(gains: np.ndarray, longest: int) -> np.ndarray:
    """Return a mask of the hours that maximise total gain, with at most `longest` selected in a row."""
    # `min_loss[n]` is the minimum lost gain of a schedule that skips hour `n` (1-based). Zero-cost
    # sentinel skips are placed before the first hour and after the last.
    min_loss = np.zeros(len(gains) + 2)
    previous_skip = np.zeros(len(gains) + 2, int)
    for hour, gain in enumerate([*gains, 0], 1):
        window_start = max(hour - longest - 1, 0)
        previous_skip[hour] = window_start + min_loss[window_start:hour].argmin()
        min_loss[hour] = min_loss[previous_skip[hour]] + gain
    selected = np.ones(len(gains), bool)
    skipped_hour = previous_skip[-1]
    while skipped_hour:
        selected[skipped_hour - 1], skipped_hour = False, previous_skip[skipped_hour]
    return selected


def limit_curtailment_duration(curtailments: DataFrame, assets: DataFrame) -> DataFrame:
    """Enforce each site's limit on consecutive curtailment hours, minimising the gain lost.

    A site with no registered limit is unconstrained; a site with a limit of zero is never curtailed.
    """

    @pandas_udf("array<boolean>")
    def select_hours_udf(gains: pd.Series, longest: pd.Series) -> pd.Series:
        return pd.Series(list(map(best_cuts, gains, longest)))

    limits = assets.where("asset_kind = 'site'").selectExpr(
        "asset_id AS site_id", "max_cut_hours"
    )
    row_number = F.row_number().over(
        Window.partitionBy("site_id").orderBy("hour_start")
    )
    curtailment_struct = struct(
        "hour_start", *[name for name in curtailments.columns if name != "hour_start"]
    )
    max_run_length = greatest(coalesce("max_cut_hours", size("cuts")), lit(0))
    return (
        curtailments.withColumn("run", interval_index("hour_start", HOUR) - row_number)
        .groupBy("site_id", "run")
        .agg(sort_array(collect_list(curtailment_struct)).alias("cuts"))
        .join(limits, "site_id", "left")
        .withColumn("chosen", select_hours_udf("cuts.gain_eur", max_run_length))
        .select(inline(arrays_zip("cuts", "chosen")))
        .where("chosen")
        .select(*[f"cuts.{name}" for name in curtailments.columns])
    )
