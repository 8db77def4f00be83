"""Relational operators over order data: cleaning, reports, windows, quality checks and models."""
