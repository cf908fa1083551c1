"""Data quality: reusable checks, the warehouse check suite, and load monitoring."""
