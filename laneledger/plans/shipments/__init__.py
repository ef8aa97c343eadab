"""Queries for the shipment master and its component datasets."""
