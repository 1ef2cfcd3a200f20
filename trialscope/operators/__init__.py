"""DataFrame-to-DataFrame operators: cleaning, rollups, marts, metrics, drivers and checks."""
