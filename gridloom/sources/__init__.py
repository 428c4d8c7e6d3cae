"""Utilities for reading input tables and persisting results and intermediate tables to shared storage."""
