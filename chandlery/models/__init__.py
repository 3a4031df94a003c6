"""Customer churn and segmentation models.

Both are fitted on all customers using iterative Spark aggregations. Sums use decimals, which are
order-independent, so the same input produces the same model regardless of partitioning.
"""
