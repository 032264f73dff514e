"""Reusable column expressions and keyed helpers."""
