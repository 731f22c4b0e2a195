"""E-commerce order analytics on Apache Spark, from raw data to published marts."""

__version__ = "0.1.0"
