"""Column expressions: dates, text parsing, zones, shards and small numeric helpers."""
