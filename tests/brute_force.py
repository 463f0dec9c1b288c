"""Helpers that load the input tables as plain Python values for brute-force reference implementations."""

from collections import defaultdict

import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def drop_nulls(values) -> list:
    """Return the non-null elements of a nullable list."""
    return [value for value in values or () if value is not None]


def load_lineups(data_dir: str) -> list[tuple[str, int, frozenset]]:
    """Return (match_id, placement, champions) for every board in the units table."""
    champions_by_board = defaultdict(set)
    for row in table(data_dir, "units_played_all"):
        if row["placement"] is not None and row["unit_name"] is not None:
            champions_by_board[row["match_id"], row["placement"]].add(row["unit_name"])
    return [
        (*key, frozenset(champions)) for key, champions in champions_by_board.items()
    ]


def placements_by_composition(data_dir: str) -> dict[frozenset, list[int]]:
    placements = defaultdict(list)
    for _, placement, champions in load_lineups(data_dir):
        placements[champions].append(placement)
    return placements


def text_of(champions) -> str:
    return "|".join(sorted(champions))


def latest_files(data_dir: str) -> list[dict]:
    sorted_files = sorted(
        table(data_dir, "match_files"),
        key=lambda file: (file["uploaded_at"], file["file_name"]),
    )
    return list({file["match_id"]: file for file in sorted_files}.values())


def boards(files: list[dict]) -> list[dict]:
    """Flatten files to one record per participant, with the file's fields, the slot and the champions in list order."""
    return [
        file
        | board
        | {
            "slot": slot,
            "champions": drop_nulls(
                unit["character_id"] for unit in drop_nulls(board["units"])
            ),
        }
        for file in files
        for slot, board in enumerate(file["participants"] or ())
        if board
    ]


def load_placed_boards(data_dir: str) -> list[dict]:
    return [
        board
        for board in boards(latest_files(data_dir))
        if board["placement"] is not None
    ]
