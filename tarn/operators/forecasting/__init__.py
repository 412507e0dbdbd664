"""Forecasting, backtesting and diagnostics for many time series at once.

Each series has key columns, a date column `ds` and a nullable value column `y`.
"""
