"""Monthly revenue and demand forecasts for any number of time series at once.

`by` lists the key columns that identify a series; if empty, there is one company-wide series. A
series has at most one row per calendar month, so window partitions stay small even for hot keys.
"""
