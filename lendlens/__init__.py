"""Credit-default risk analytics on Spark: from raw loan tables to explained predictions."""

__version__ = "0.1.0"
