"""Data quality tests that gate mart publication, and audits of the raw layer."""
