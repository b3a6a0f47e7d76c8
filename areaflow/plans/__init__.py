"""The named analyses and load jobs, as functions over DataFrames.

Each module keeps, beside its functions, DuckDB SQL that states the same result
over the stored tables; the test-suite compares the two.
"""
