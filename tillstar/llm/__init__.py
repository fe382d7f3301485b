"""Operators that turn a raw text corpus into training data.

Every operator takes and returns DataFrames and keeps its working tables in
the shared folder named by ``spark.checkpoint.dir``. ``queries`` applies the
operators to a folder of Parquet tables.
"""
