"""Models that impute missing catalog values and tune search relevance."""
