"""Data and billing audits."""
