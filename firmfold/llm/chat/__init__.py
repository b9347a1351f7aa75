"""Convert conversation logs with tool calls into canonical training records, natively in Spark."""
