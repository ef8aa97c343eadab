"""Service and spend analyses."""
