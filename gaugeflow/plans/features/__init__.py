"""The hourly feature table and the model examples derived from it."""
