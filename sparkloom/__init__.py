"""sparkloom: batch analytics jobs on Spark DataFrames.

Retail reporting over customers and purchases, spatial joins and grid
density on the plane, sparse matrix products, JSON reading ingestion,
nested person documents with bulk updates, and category-tree traversal.
Every operator is a function from DataFrames to a DataFrame built from
Spark's built-in expressions, so Catalyst plans it and the work spreads
over the cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
