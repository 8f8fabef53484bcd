"""DataFrame-to-DataFrame operators: cleaning, enrichment, marts, checks."""
