"""Analytical queries on market and crawl data. None of them modifies its input tables."""
