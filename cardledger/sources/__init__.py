"""Readers and writers: input feeds, warehouse storage and CSV exports."""
