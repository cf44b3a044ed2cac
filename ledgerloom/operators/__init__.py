"""DataFrame-to-DataFrame operators: rollups, keyed merges, profiles and checks."""
