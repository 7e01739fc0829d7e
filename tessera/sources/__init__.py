"""Sources: delimited files in many dialects, file listings and record numbers, JSON documents."""
