"""Jobs that load a batch of new rows into a target table."""
