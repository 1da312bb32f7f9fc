"""PySpark telemetry processing, forecasting and dispatch recommendations for renewable fleets."""

__version__ = "0.1.0"
