"""Column functions: calendar weeks, number masks, digests, Markdown and JSON payloads."""
