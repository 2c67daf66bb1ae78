"""Gauge and rain series resampled to a dense hourly grid."""
