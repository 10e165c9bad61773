"""Continuous maintenance of the clean tables, cubes and share report from arriving files."""
