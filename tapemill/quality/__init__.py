"""Data quality: constraint reports, bronze document audits and bar checks."""
