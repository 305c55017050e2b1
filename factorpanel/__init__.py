"""Company fundamentals on Spark: from raw listings, reports and prices to a scored screen."""

__version__ = "0.1.0"
