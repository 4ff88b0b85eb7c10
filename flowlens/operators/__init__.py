"""Core DataFrame transformations for flows, prices, network samples and daily series."""
