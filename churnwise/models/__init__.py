"""Churn models on ``pyspark.ml``: fitting, early stopping, scoring and nearest neighbours."""
