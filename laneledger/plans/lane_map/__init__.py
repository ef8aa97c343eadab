"""Lane map queries."""
