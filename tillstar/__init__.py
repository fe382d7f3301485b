"""tillstar: a Spark-native retail sales warehouse.

Reads a feed of sales lines and two master extracts as text, cleans and
deduplicates them, loads a star schema of five dimensions and one fact table
(in batch, incrementally or as a stream), and answers OLAP reports, KPIs and
audits over it with DataFrames and Spark SQL.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
