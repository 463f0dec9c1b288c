"""Builders for test input tables. All players, matches and malformed documents are synthetic."""

import itertools
import json
import os
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake.sources.schemas import INPUT_SCHEMAS

FIRST_DAY = date(2024, 3, 30)
CHAMPIONS = [
    "Akali",
    "K/DA Akali",
    "TrueDamage",
    "akali",
    "",
    "Zoé",
    "Zoé",
    "￮",
    "\U0001f409",
    "Bo ",
    "Bo",
]
CHAMPION_IDS = [f"AB10_Champ{letter}" for letter in "ABCDEFGH"] + [
    "ab10_mote",
    "",
    "AB_x:y",
]
ITEMS = [
    "Empty Bag",
    "Empty Bag",
    "Unstable Concoction",
    "Zephyr",
    "Bell",
    "Anvil",
    "bell",
    "",
]
ITEM_IDS = [
    "AB_Item_Bag",
    "AB_Item_Wind",
    "AB5_Item_WovenMk2bAnvil",
    "AB7_Item_a1b2",
    "AB9_Item",
    "AB10_Item_E",
    "Odd",
]
AUGMENT_IDS = [
    "AB7_Augment_EarlyWager2",
    "AB9_Augment_Quiet",
    "AB_Augment_Rusty",
    "AB_AB_Twice",
    "ab_lower",
]
TRAIT_IDS = ["Set10_Fog", "Set10_Loam", "Set10_Wick", "Set10_Fog1"]
VERSIONS = [
    "Version 14.9.583.1",
    "x64 Version 14.10.589.2 <live/14.10>",
    "Version 14.10.1",
    "Version 9.24.1",
    "none",
]


def at(day: int, hour: float = 0) -> datetime:
    """Return the UTC timestamp at the given offset from the start of FIRST_DAY."""
    return datetime.combine(FIRST_DAY, datetime.min.time(), UTC) + timedelta(
        days=day, hours=hour
    )


def unit(champion, items=(), tier=1, rarity=0) -> dict:
    return {
        "character_id": champion,
        "item_names": items,
        "rarity": rarity,
        "tier": tier,
    }


def make_board(placement, *units, puuid=None, augments=(), traits=()) -> dict:
    """Build a participant record. Units are dicts or champion IDs; traits are (name, style) pairs."""
    return {
        "puuid": puuid,
        "placement": placement,
        "augments": augments,
        "traits": [
            {"name": name, "num_units": 2, "style": style} for name, style in traits
        ],
        "units": [unit(spec) if isinstance(spec, str) else spec for spec in units],
    }


def make_match_file(
    match_id, *boards, day=0, hour=0.5, version="Version 14.9.583.1", **overrides
) -> dict:
    uploaded_at = at(day, hour)
    return {
        "file_name": f"{match_id}-{uploaded_at:%y%m%d}.parquet",
        "uploaded_at": uploaded_at,
        "match_id": match_id,
        "game_datetime": at(day - 1, 12),
        "game_length": 2000.5,
        "game_version": version,
        "queue_id": 1100,
        "participants": list(boards),
    } | overrides


def document(file: dict, **extra_info) -> str:
    """Build the JSON response body that corresponds to a match file."""
    start_ms = file["game_datetime"] and round(file["game_datetime"].timestamp() * 1000)
    info = {
        name: file[name]
        for name in ("game_length", "game_version", "queue_id", "participants")
    }
    payload = {
        "info": {"game_datetime": start_ms} | info | extra_info,
        "metadata": {"match_id": file["match_id"]},
    }
    return json.dumps(payload).replace('"item_names"', '"itemNames"')


def make_fetch(fetch_id: int, file: dict) -> tuple:
    return fetch_id, file["match_id"], file["uploaded_at"], 200, document(file)


def catalog(endpoint, assets, version="13.24.1", locale="en_US") -> tuple:
    """Build a catalog row from (id, name) pairs."""
    entries = {
        f"key{i}": {"id": asset_id, "name": name}
        for i, (asset_id, name) in enumerate(assets)
    }
    return version, locale, endpoint, json.dumps({"data": entries})


def write_table(path: Path, table: str, rows) -> None:
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def set_mtime(path: Path, modified_at: datetime) -> None:
    os.utime(path, (modified_at.timestamp(),) * 2)


def write_tables(data_dir: Path, **tables) -> str:
    for table in INPUT_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


class EdgeCaseGenerator(random.Random):
    """Generate data for small tables with many nulls, duplicates, ties, boundary timestamps and malformed documents."""

    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def some(self, factory, max_size):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def instant(self):
        day = self.choice([-29, -22, 0, 1, 2, 2, 3, 5, 6, 7, 8])
        return at(
            day, self.choice([0, 0, 0.5, 1, 1 + 1 / 3600e3, 1 / 12, 24 - 0.5 / 3600])
        )

    def match_id(self):
        if self.random() < 0.3:
            return "NA1_hot"
        return self.choice(["NA1_", "WE2_", "plain", "a-b_"]) + str(self.randrange(20))

    def puuid(self):
        return (
            f"p{min(self.randrange(150), self.randrange(150))}"
            if self.random() < 0.7
            else "p0"
        )

    def placement(self):
        return self.pick(range(10))

    def participant(self):
        def make_trait():
            return {
                "name": self.pick(TRAIT_IDS),
                "num_units": self.pick([1, 2]),
                "style": self.pick(range(6)),
            }

        def make_unit():
            items = self.some(lambda: self.choice(ITEM_IDS), 3)
            return unit(
                self.pick(CHAMPION_IDS),
                items,
                self.pick(range(1, 5)),
                self.pick([0, 1, 2, 3, 4, 6, 9]),
            )

        return {
            "puuid": self.maybe(self.puuid()),
            "placement": self.placement(),
            "gold_left": self.pick(range(9)),
            "last_round": self.pick(range(20, 40)),
            "augments": self.some(lambda: self.choice(AUGMENT_IDS), 4),
            "traits": self.some(make_trait, 4),
            "units": self.some(make_unit, 7),
        }

    def file(self):
        uploaded_at = self.instant()
        match_id = self.match_id()
        file_prefix = match_id if self.random() < 0.7 else self.match_id()
        suffix = self.choice(
            [f"-{uploaded_at:%y%m%d}.parquet"] * 9
            + ["-240401.parquet.tmp", "-1240401.parquet", ""]
        )
        lengths = [
            0.0,
            -1.0,
            2150.0,
            1e18,
            float("nan"),
            *(self.uniform(900, 3000) for _ in range(3)),
        ]
        return {
            "file_name": file_prefix + suffix,
            "uploaded_at": uploaded_at,
            "match_id": match_id,
            "game_datetime": self.maybe(self.instant()),
            "game_length": self.pick(lengths),
            "game_version": self.pick(VERSIONS),
            "queue_id": self.pick([1100] * 6 + [1090]),
            "participants": self.some(self.participant, 10),
        }

    def later_file(self):
        file = self.file()
        return file | {
            "uploaded_at": file["uploaded_at"] + timedelta(days=self.choice([0, 0, 17]))
        }

    def fetch(self, fetch_id):
        file = self.file() | {"game_length": self.pick([2150, 2150.0, 0.25])}
        body = document(
            file, set_number=self.choice([10, "10", 1.5, None, True, [], {}, 'a"b\\'])
        )
        malformed = [
            body[:-1],
            body[:90],
            body + "]",
            f"[{body}]",
            "",
            "null",
            "{}",
            '{"info": {}}',
            "<html>",
            None,
        ]
        variants = [
            body.replace(", ", ",\n "),
            body.replace('{"info": {', '{"info": {"set_number": "first", '),
        ]
        body = self.choice([body] * 30 + malformed + variants * 3)
        requested_id = file["match_id"] if self.random() < 0.85 else self.match_id()
        return (
            fetch_id,
            requested_id,
            self.instant(),
            self.pick([200] * 12 + [403, 404, 429, 500, 503]),
            body,
        )

    def catalogs(self):
        ids_by_endpoint = {
            "items": ITEM_IDS,
            "champs": CHAMPION_IDS,
            "augments": AUGMENT_IDS,
            "traits": TRAIT_IDS,
            "maps": ["m"],
        }
        for version in ("13.24.1", "14.9.1", "14.9.2", "14.10.1", "14.11.1", "next"):
            for locale in ("en_US", "el_GR"):
                for endpoint, asset_ids in ids_by_endpoint.items():
                    labels = ITEMS if endpoint == "items" else CHAMPIONS[:4]
                    row = catalog(
                        endpoint,
                        [(self.pick(asset_ids), self.pick(labels)) for _ in asset_ids],
                        version,
                        locale,
                    )
                    is_valid = version == "13.24.1" or self.random() < 0.75
                    yield (
                        row
                        if is_valid
                        else (
                            *row[:3],
                            self.choice([row[3][:-1], '{"data": []}', '{"data": {}}']),
                        )
                    )

    def repeated(self, factory, count):
        rows = [factory() for _ in range(count)]
        return (
            rows
            + self.choices(rows, k=count // 4)
            + [row for row in rows if str(row[0]).endswith("7")]
        )


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = EdgeCaseGenerator(seed)
    regions = ["NA1", "WE2"]
    leagues = ["challenger", "grandmaster", "master"]
    points = itertools.cycle([None, 0, 250, 250, 999, -3, 40])
    daily_versions = [
        ["14.9.1"],
        ["14.9.1", "x"],
        ["14.10.1"],
        ["14.9.2"],
        [None],
        ["14.10.1"],
        [],
        ["14.10.1"],
        ["14.10.1"],
    ]

    def make_ladder_entry():
        entry_key = (
            rng.instant().date(),
            rng.choice(regions),
            rng.choice(leagues),
            f"s{rng.randrange(9)}",
        )
        return *entry_key, next(points), 1, 1

    def make_unit_row():
        items = rng.some(lambda: rng.choice(ITEMS), 5)
        return (
            rng.match_id(),
            rng.placement(),
            rng.pick(CHAMPIONS),
            rng.pick([1, 2, 3]),
            items,
        )

    def make_trait_row():
        names = rng.some(lambda: rng.choice(TRAIT_IDS), 4)
        styles = rng.some(lambda: rng.randrange(-1, 6), 4)
        return rng.match_id(), rng.placement(), names, styles

    def make_augment_row():
        return (
            rng.match_id(),
            rng.placement(),
            rng.some(lambda: rng.choice(AUGMENT_IDS), 4),
        )

    def make_listing():
        return rng.puuid(), rng.match_id(), rng.maybe(rng.instant()), rng.instant()

    def make_unique_files(factory, count):
        return list(
            {
                file["file_name"]: file for file in (factory() for _ in range(count))
            }.values()
        )

    rarities = (
        (rng.pick(CHAMPIONS[:8]), rng.pick([0, 1, 2, 3, 4, 5, 6])) for _ in range(18)
    )
    accounts = [
        (f"s{i}", region, f"p{rng.randrange(10)}")
        for i in range(7)
        for region in regions
    ]
    return {
        "ladder_entries": rng.repeated(make_ladder_entry, 120),
        "summoners": accounts + accounts[:3],
        "match_listings": rng.repeated(make_listing, 500),
        "match_fetches": [rng.fetch(fetch_id) for fetch_id in range(260)],
        "match_files": make_unique_files(rng.file, 220),
        "units_played_all": rng.repeated(make_unit_row, 4000),
        "traits_played_all": rng.repeated(make_trait_row, 600),
        "augments_played_all": rng.repeated(make_augment_row, 600),
        "unit_rarity": list(dict.fromkeys(rarities)),
        "version_lists": [
            (at(day).date(), versions) for day, versions in enumerate(daily_versions)
        ],
        "asset_catalogs": list(rng.catalogs()),
        "match_files_later": make_unique_files(rng.later_file, 120),
    }
