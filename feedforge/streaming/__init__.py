"""Structured Streaming: intra-day feeds kept up to date as base-table rows arrive."""
