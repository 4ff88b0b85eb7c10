"""Reports for analysts, built on the core operators."""
