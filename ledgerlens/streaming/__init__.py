"""Structured Streaming jobs over the invoice feed and the approval log."""
