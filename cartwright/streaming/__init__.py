"""Structured Streaming jobs over the cart, shipping and status feeds."""
