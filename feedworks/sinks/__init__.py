"""Writers: text forms, JSON archives, cells and keyed tables."""
