"""Point-in-time incident risk prediction for care facilities, built on Spark.

Transforms raw care records into prediction windows with leakage-free features, calibrated risk
models, expected claim costs, daily action queues and financial backtests.
"""

__version__ = "0.1.0"
