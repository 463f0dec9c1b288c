"""Constants for the game and its published data."""

LOBBY_SIZE = 8
ITEM_SLOTS = 3
AUGMENT_PICKS = 3
RANKED_QUEUE = 1100

# Leagues whose players' matches are ingested.
TRACKED_LEAGUES = ("challenger", "grandmaster")

# Default catalog for resolving ids to display names.
CATALOG_VERSION = "13.24.1"
LATEST_CATALOG_VERSION = "14.10.1"
CATALOG_LOCALE = "en_US"

# Prefix of every champion, item and augment id, usually followed by a set number.
ID_PREFIX = "AB"

# Two champions are published under names that players don't use.
CHAMPION_RENAMES = {"Akali": "K/DA Akali", "TrueDamage": "True Damage Akali"}

# Shop cost by rarity code. For unmapped codes, the cost equals the code.
COST_BY_RARITY = {0: 1, 1: 2, 2: 3, 6: 5}

# Number of shop copies needed for one unit of each tier.
COPIES_BY_TIER = {1: 1, 2: 3, 3: 9}

# Display labels by trait style code.
STYLE_LABELS = {0: "No style", 1: "Bronze", 2: "Silver", 3: "Gold", 4: "Prismatic"}
UNKNOWN_STYLE = "-"

# Item array entries that aren't equipment.
EMPTY_BAG = "Empty Bag"
PSEUDO_ITEMS = (EMPTY_BAG, "Unstable Concoction")

# The catalog doesn't flag support items, so they are matched by these exact names.
SUPPORT_ITEMS = (
    "Aegis of the Legion",
    "Zephyr",
    "Zeke's Herald",
    "Locket of the Iron Solari",
    "Shroud of Stillness",
    "Obsidian cleaver",
    "Chalice of Power",
    "Bashee's Veil",
    "Virtue of the Martyr",
    "Randuin's Omen",
    "Zz'Rot Portal",
    "Needlessly Big Gem",
)

# Types of all other items, keyed by the first two underscore-separated segments of the id.
ITEM_TYPE_BY_PREFIX = {
    f"{ID_PREFIX}_Item": "Normal Item",
    f"{ID_PREFIX}5_Item": "Radiant Item",
    f"{ID_PREFIX}7_Item": "Shimmerscale Item",
    f"{ID_PREFIX}4_Item": "Ornn Item",
    f"{ID_PREFIX}9_Item": "Ornn Item",
    f"{ID_PREFIX}10_Item": "Emblem",
}

# Reports exclude combinations with this many occurrences or fewer.
SMALL_SAMPLE_THRESHOLD = 3
