"""Exchange-flow analytics on Spark: ETH exchange inflows and outflows, compared with price and network congestion."""

__version__ = "0.1.0"
