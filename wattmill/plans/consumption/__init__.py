"""Consumption pipeline: builds baselines, a forecast and gold tables from raw site readings."""
