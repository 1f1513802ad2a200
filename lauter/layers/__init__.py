"""Jobs that load the feed into the medallion layers: raw files (bronze), versions (silver) and counts (gold)."""
