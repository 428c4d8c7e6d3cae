"""Idempotent batch jobs that take input and output paths and quarantine invalid rows."""
