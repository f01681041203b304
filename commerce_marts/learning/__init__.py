"""Models trained on order history: churn, forecasting, segmentation and lifetime value."""
