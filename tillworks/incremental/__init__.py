"""Incremental table updates from change feeds and late-arriving rows, avoiding full rebuilds."""
