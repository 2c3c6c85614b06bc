"""House-listing analytics on Spark: from stored web pages to a reporting model, market reports and forecasts."""

__version__ = "0.1.0"
