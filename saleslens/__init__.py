"""saleslens: order-line sales analytics on Spark.

Ingest workbooks and raw order lines, profile and clean them, derive margin,
shipping and calendar features, and answer business reports, exploratory
statistics, customer segmentation and dashboard slice queries as DataFrame
functions that run on a Spark cluster.
"""

__version__ = "0.1.0"
