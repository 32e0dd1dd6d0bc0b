"""The analyses, as functions from DataFrames to a DataFrame, each with reference SQL beside it."""
