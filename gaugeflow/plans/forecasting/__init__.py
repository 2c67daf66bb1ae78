"""Training, scoring and evaluation of the forecast models."""
