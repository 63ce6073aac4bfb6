"""Trip and demand models.

Each is fitted from sums that Spark aggregates in a small, fixed number of scans, and applied with
joins and column expressions. There is no sampling, and no trip rows are processed in Python.
"""
