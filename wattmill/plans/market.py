"""Market rules and thresholds shared by the consumption pipeline and demand response."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from importlib.resources import files
from pathlib import Path

# The baseline scenario against which all others are compared.
STANDARD = "standard"


@dataclass(frozen=True)
class MarketRules:
    """Action thresholds and load curtailment limits for a site.

    Prices are in EUR/MWh. Battery state of charge stays between `min_soc_pct` and `max_soc_pct`;
    within that range a battery sells at very high prices above `sell_above_soc_pct` and buys at
    normal prices below `buy_below_soc_pct`. Load ratios are relative to a site's baseline load.
    """

    low_price: float = 50
    high_price: float = 200
    very_high_price: float = 300
    curtailable_share: float = 0.3
    min_curtailable_mw: float = 0.5
    min_soc_pct: float = 20
    max_soc_pct: float = 90
    sell_above_soc_pct: float = 40
    buy_below_soc_pct: float = 80
    low_load_ratio: float = 0.5
    high_load_ratio: float = 1.5

    @classmethod
    def of(cls, overrides: Mapping[str, float]) -> MarketRules:
        """Override the defaults, rejecting unknown names and values that are not finite numbers."""
        field_names = [field.name for field in fields(cls)]
        for name, value in overrides.items():
            if (
                name not in field_names
                or not isinstance(value, int | float)
                or not math.isfinite(value)
            ):
                raise ValueError(
                    f"Cannot set {name} to {value!r}; give numbers for {field_names}."
                )
        return cls(**overrides)


def load_rules(path: str) -> MarketRules:
    """Read thresholds from a JSON file such as `{"high_price": 180}`."""
    return MarketRules.of(json.loads(Path(path).read_text(encoding="utf-8")))


def load_scenarios(path: str | None = None) -> dict[str, MarketRules]:
    """Read named sets of thresholds from a JSON file, by default from `scenarios.json`."""
    source = Path(path) if path else files(__package__) / "scenarios.json"
    scenarios = json.loads(source.read_text(encoding="utf-8"))
    return {name: MarketRules.of(overrides) for name, overrides in scenarios.items()}
