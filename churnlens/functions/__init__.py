"""Reusable column expressions: value parsing and safe arithmetic."""
