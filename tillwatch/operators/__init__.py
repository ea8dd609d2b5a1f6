"""Reusable DataFrame transformations that are independent of the input source."""
