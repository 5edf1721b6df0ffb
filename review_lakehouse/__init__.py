"""A bronze, silver and gold lakehouse for product reviews, built on Spark batch and streaming jobs."""

__version__ = "0.1.0"
