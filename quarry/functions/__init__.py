"""Column-level helpers: dates, text and JSON documents."""
