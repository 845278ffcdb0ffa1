"""Models for behaviour segmentation, traffic forecasting, churn, late payment and anomaly detection."""
