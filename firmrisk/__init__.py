"""Profile, segment and score firms for financial distress with Apache Spark."""

__version__ = "0.1.0"
