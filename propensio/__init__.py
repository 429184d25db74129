"""Propensity scoring on Spark: prepare daily user snapshots, train and apply an engagement model,
rank the scores into deciles and publish day-partitioned outputs that can be rerun safely."""

__version__ = "0.1.0"
