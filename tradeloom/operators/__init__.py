"""General-purpose table operators that stay distributed even under heavy key skew."""
