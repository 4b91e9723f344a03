"""Customer-retention analytics on Spark.

Ingest and verify landed extracts, enforce data-quality rules, clean customers
and build features, train and compare churn classifiers with MLlib, score and
explain churn risk in batch or on a stream, and monitor drift and model
performance. Every job is a DataFrame plan that runs at cluster scale.
"""

__version__ = "0.1.0"
