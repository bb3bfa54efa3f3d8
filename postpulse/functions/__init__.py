"""Column-level building blocks: text, JSON records, timestamps."""
