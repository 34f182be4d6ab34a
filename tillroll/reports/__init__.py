"""Read-only reports and audits for accounting and printer operations."""
