"""Report definitions, grouped by subject. Each takes ``(spark, source)`` and returns a DataFrame.

All reports cover trips that start and end within the year. No other cleaning is applied unless a
report says so: duplicates, outliers and negative amounts are included. The ``sql`` folder contains
independent SQL implementations of the same reports.
"""
