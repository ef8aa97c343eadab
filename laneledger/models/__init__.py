"""Models trained on historical loads and lane-weeks using Spark ML and aggregations."""
