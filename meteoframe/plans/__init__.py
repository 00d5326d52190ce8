"""End-to-end analyses: each is a lazy function of DataFrames returning a DataFrame.

Modules keep, beside each analysis, the DuckDB SQL that states the same result
over tables registered under their own names; the test suite compares the two.
"""
