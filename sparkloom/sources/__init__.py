"""Readers for the input tables and raw text formats, and the output writers."""
