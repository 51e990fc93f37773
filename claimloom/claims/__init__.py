"""Payer procedure claims: audit, data quality, coding and billing patterns."""
