"""Load, merge, audit and export the flat unit, trait, augment and rarity tables."""
