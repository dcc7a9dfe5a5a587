"""Films: cleaning reviews, joining them to the catalog, rankings and score models."""
