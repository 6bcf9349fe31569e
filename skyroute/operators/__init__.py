"""Relational operators over route tables: aggregates, current state, placement, validation."""
