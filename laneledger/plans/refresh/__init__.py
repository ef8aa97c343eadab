"""Restartable scheduled jobs."""
