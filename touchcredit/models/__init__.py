"""Fitted and statistical models.

Spark aggregates the data into statistics whose size is independent of the row count, such as a Gram
matrix or a day-by-channel table. Only these are solved locally; Spark then applies the result.
"""
