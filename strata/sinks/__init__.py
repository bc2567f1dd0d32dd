"""Writers: partition replacement, appends, full rewrites, checked and sized writes, CSV export and catalog tables."""
