"""Model-based predictions and estimates."""
