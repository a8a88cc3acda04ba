"""City complaint log analytics: cleaning, counts, trends, response times and locations."""
