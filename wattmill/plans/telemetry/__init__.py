"""Operational dashboards and analytics for inverter, turbine and digester telemetry."""
