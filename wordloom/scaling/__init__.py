"""General-purpose DataFrame utilities that scale under heavy key skew."""
