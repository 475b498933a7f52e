"""Fixtures for the LLM training data tests."""

import pytest
