"""End-to-end warehouse runs and run logging."""
