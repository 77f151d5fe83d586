"""Tests for the lexivote package."""
