"""Readers and writers for CSV files, feeds, the fact table and the three store backends."""
