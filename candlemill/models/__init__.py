"""Models fitted to bar data: forecasting, factor analysis, clustering and anomaly detection."""
