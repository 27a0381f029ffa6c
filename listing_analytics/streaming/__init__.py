"""Structured Streaming intake of listing rows."""
