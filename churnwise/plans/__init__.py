"""The package's queries: customer table, reports, quality checks, models."""
