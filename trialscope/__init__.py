"""Product analytics for free-trial event logs on Apache Spark."""

__version__ = "0.1.0"
