"""Feature encoding, training, tuning and run tracking.

All solvers and saved pipeline stages are standard Spark ML components.
"""
