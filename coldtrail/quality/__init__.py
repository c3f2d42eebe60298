"""Data quality checks, content manifests, and row reconciliation audits."""
