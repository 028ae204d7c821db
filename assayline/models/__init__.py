"""Models trained on Silver: segmentation, risk and churn scoring, forecasting, anomaly detection."""
