"""Lane costing and waterfall analyses."""
