"""Load a housing register into a warehouse table with Spark, and monitor source and target."""

__version__ = "0.1.0"
