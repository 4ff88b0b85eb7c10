"""Models for regression, forecasting, classification, regime clustering and anomaly detection."""
