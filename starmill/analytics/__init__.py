"""Warehouse analytics: exact reports, sketches with documented error bounds, and fitted models."""
