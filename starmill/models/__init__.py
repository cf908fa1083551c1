"""Warehouse models: staging views, a star schema of products and reviewers, and two marts."""
