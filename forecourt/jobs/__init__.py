"""Batch jobs that ingest adverts from pages and CSV files and maintain the store."""
