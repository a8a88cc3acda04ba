"""General-purpose DataFrame operators that return exact results and handle key skew."""
