"""Sales, stock and replenishment analytics for a distributor network, on Apache Spark."""

__version__ = "0.1.0"
