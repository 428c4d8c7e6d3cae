"""Spark ML models trained on runs, requests and boards."""
