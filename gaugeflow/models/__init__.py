"""Random forest models for river forecasting: training, persistence, scoring and evaluation."""
