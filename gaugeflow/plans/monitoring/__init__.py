"""Data quality and health monitoring for sources and sensors."""
