"""salesforge: a Spark-native ETL and reporting engine for messy sales order lines.

Raw order lines arrive as CSV drop files, as JSON messages on a topic, or as a
typed export.  One set of Column expressions cleans them for batch and
Structured Streaming alike; cleaned rows are stored as Parquet partitioned by
month and region, and summary tables (monthly, regional, category, product,
order and customer views) are built from that store with built-in aggregates.
"""

__version__ = "0.1.0"
