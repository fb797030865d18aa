"""churnwise: customer-churn analytics on Spark DataFrames.

The package joins a phone and internet provider's raw customer extracts
(contract, internet, personal and phone) into one customer table, cleans it,
derives churn, tenure and billing features, reports revenue and tenure by
segment, and trains, tunes and compares churn models with ``pyspark.ml``.

Every entry point is a plain function from DataFrames (or a folder of Parquet
tables) to a DataFrame; nothing runs at import time.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
