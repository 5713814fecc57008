"""Data quality checks: schema tests, source freshness and data loss audits."""
