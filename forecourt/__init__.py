"""Profile, prepare, segment and price vehicle listings on Apache Spark."""

__version__ = "0.1.0"
