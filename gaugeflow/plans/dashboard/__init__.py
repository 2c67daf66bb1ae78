"""Published forecasts and their accuracy."""
