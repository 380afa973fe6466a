"""Forecasting, classification and clustering models.

MLlib is used for models whose training set scales with the data, or that are persisted for later
scoring. Models of a single monthly series have only twelve training rows per year, but there is
one per location and backtest month, so those fits are distributed across Spark tasks instead.
"""

SEED = 42
