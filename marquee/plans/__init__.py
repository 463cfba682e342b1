"""Jobs over the movie catalogue, each a function of (spark, bronze folder)."""
