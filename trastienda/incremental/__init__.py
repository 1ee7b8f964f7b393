"""Incremental table updates from audited loads, avoiding full rebuilds."""
