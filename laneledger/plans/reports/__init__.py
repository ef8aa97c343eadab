"""Reports and searches over the shipment master."""
