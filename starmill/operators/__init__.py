"""Schema-agnostic relational operators that are robust to data skew from hot keys."""
