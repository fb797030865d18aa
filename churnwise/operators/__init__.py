"""Reusable DataFrame operators: joins, exact seeded ranking, resampling, encoding, metrics."""
