"""Readers for the route tables in every delivered format, with malformed-record policies."""
