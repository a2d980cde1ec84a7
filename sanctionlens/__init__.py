"""Sanction analytics over coded world-news events, on Spark DataFrames, SQL and MLlib."""
