"""Backfill of periodic reports and their refresh from a streamed job log."""
