"""Network analyses."""
