"""Reports over raw or curated data. Each takes DataFrames and returns a DataFrame.

Raw inputs are the union of the raw feeds; sales inputs are the curated table with exact amounts.
"""
