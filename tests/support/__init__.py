"""Shared test utilities: synthetic feeds, result comparison and fault injection."""
