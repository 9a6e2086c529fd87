"""DataFrame transformations for the audit steps and related data quality checks."""
