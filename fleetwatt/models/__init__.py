"""Forecast models: training data, fitting, persistence and inference."""
