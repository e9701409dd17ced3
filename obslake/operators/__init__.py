"""Table-level operators: flatten, validate, rank, roll up, match and classify."""
