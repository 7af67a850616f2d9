"""Graph algorithms for the co-inventor network."""
