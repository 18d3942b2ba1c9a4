"""A workforce warehouse on Spark: staff records, leave and message conduct."""

__version__ = "0.1.0"
