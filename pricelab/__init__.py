"""pricelab: crop price analytics on Spark.

Cleaning and daily roll-up of market price quotes, series building,
exploration and profiling, per-series model backtests and forecasts,
and the decision and serving-card jobs built on them.
"""
