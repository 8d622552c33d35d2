"""Models trained on usage data: churn prediction, clustering, forecasting, imputation and anomaly detection."""
