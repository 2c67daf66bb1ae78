"""Ingestion of raw API responses into typed tables."""
