"""Reports on champions, items, augments, compositions and players that the dashboard marts do not cover."""
