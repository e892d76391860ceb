"""Small synthetic input tables that cover edge cases and invalid records."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tastegrid.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
HOT_USER, HOT_ITEM = 7, 42
USERS = [HOT_USER, *range(0, 190, 5), 1000, 2**40 + 3, 2**62 + 11]
ITEMS = [HOT_ITEM, *range(1, 160, 4), 2**35]

# Batch 3 is missing, and batch 5 contains only invalid rows.
BATCHES = [1, 2, 4, 6]

# Synthetic parser edge cases, including deliberately malformed lines.
EDGE_CASE_LINES = [
    "",
    "\r",
    "\t\t",
    "   ",
    "user\titem\trating",
    "\ufeff3\t4\t5\r",
    "3\t\ufeff4\t5",
    "3\t4\t2\t\t\r",
    "3\t4\t2\r\r",
    "3\t4\t2\r\t",
    "3\r4\t2\t1",
    "+6\t0043\t-2",
    "6\t43\t-0",
    "0\t4\t5",
    "3\t-4\t5",
    "3\t4",
    "3",
    "3\t\t4\t5",
    "\t3\t4\t5",
    " 3\t4\t5",
    "3\t4\t4.5",
    "3,4,5",
    "\uff13\t4\t5",
    "3\t4\t5\u00a0",
    "3\t4\t5\u2028",
    "3\t4\t5\tnote",
    "1234567890123456789\t4\t5",
    "999999999999999999\t4\t5",
    "8\t43\t4" + "\t17" * 20_000,
    "8\t43\t1" + "\t17" * 20_000 + "x",
]
FILE_NAMES = ["b.txt", "B.txt", "_a b+c%20.txt", "x/y=z:1", "\u00e4\u2605.txt"]


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet, empty unless provided, and return the directory."""
    for name, schema in SCHEMAS.items():
        columns = schema.replace("ARRAY<DOUBLE>", "DOUBLE[]").replace("_NTZ", "")
        with duckdb.connect() as conn:
            arrow_schema = (
                conn.sql(f"CREATE TABLE t ({columns}); FROM t").to_arrow_table().schema
            )
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def awkward(seed: int = 1) -> dict[str, list[tuple]]:
    """Build skewed tables in which one user and one item each account for a third of the rows."""
    rng = random.Random(seed)
    normal = np.random.default_rng(seed).normal

    def random_pair() -> tuple[int, int]:
        user = HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)
        return user, HOT_ITEM if rng.random() < 1 / 3 else rng.choice(ITEMS)

    def random_dirty_pair() -> tuple:
        bad_ids = [None, -1, 777]
        return tuple(
            rng.choice(bad_ids) if rng.random() < 0.04 else key for key in random_pair()
        )

    def random_rating() -> float | None:
        if rng.random() < 0.15:
            return rng.choice(
                [None, NAN, INF, -INF, 0.0, -0.0, 0.5, -0.5, -1.0, -2.0, 7.0, 3.7]
            )
        return rng.choice([1.0, 2.0, 2.5, 3.0, 4.0, 4.0, 4.5, 5.0])

    def random_vector() -> list[float]:
        return normal(0.18, 0.25, 100).tolist()

    def build_factors(ids: list[int]) -> list[tuple]:
        shared = random_vector()
        edge_cases = [
            random_vector(),
            shared,
            shared,
            shared,
            [2 * x for x in shared],
            [0.0] * 100,
            *invalid_vectors,
        ]
        vectors = edge_cases + [random_vector() for _ in ids[len(edge_cases) :]]
        rows = list(zip(ids, vectors))
        return [*rows[:20], *rows[24:], (-1, random_vector())]

    def build_lines(n_fields: int) -> list[tuple]:
        rows = []
        for name, size in zip(FILE_NAMES, [150, 40, 1, 60, 30]):
            records = [
                (*(n % 10**17 + 1 for n in random_pair()), rng.randrange(6))
                for _ in range(size)
            ]
            lines = ["\t".join(map(str, record[:n_fields])) for record in records]
            if size > 50:
                lines = [line + "\r" for line in lines] + EDGE_CASE_LINES
                rng.shuffle(lines)
            line_nos = (index + 1 + 3 * (index > 100) for index in range(len(lines)))
            rows += [(name, line_no, line) for line_no, line in zip(line_nos, lines)]
        return rng.sample(rows, len(rows))

    invalid_vectors = [None, [], [0.1] * 99, [0.1] * 101]
    invalid_vectors += [[0.1] * 99 + [last] for last in (None, NAN, INF, -INF)]

    # The timestamps span New York's daylight saving time gap.
    def random_timestamp() -> datetime | None:
        offset = timedelta(minutes=rng.randrange(300))
        return None if rng.random() < 0.05 else datetime(2025, 3, 9) + offset

    log = []
    for batch_no in BATCHES:
        for _ in range(380):
            seq = rng.randrange(100) + 100 * (batch_no - (rng.random() < 0.1))
            log.append(
                (
                    seq,
                    batch_no,
                    *random_dirty_pair(),
                    random_rating(),
                    random_timestamp(),
                )
            )
    log += rng.sample(log, 60) + [(row[0], 6, *row[2:]) for row in rng.sample(log, 60)]
    log += [(900, 5, None, 1, 3.0, None), (901, 5, 5, 1, None, None)]

    notes = [None, "", " padded ", "tab\tand\nline", "e\u0301 \u00e9"]
    updates = {(*random_pair(), rng.choice([1, 3, 4])) for _ in range(70)}
    updates = [
        (
            *key,
            *(
                rng.choice(invalid_vectors) if rng.random() < 0.2 else random_vector()
                for _ in "uv"
            ),
        )
        for key in sorted(updates)
    ]
    tile_picks = [tuple(n // 10 for n in random_pair()) for _ in range(120)]
    return {
        "rating_log": rng.sample(log, len(log)),
        "drift_log": [
            (seq, (item or 0) % 5, user, item, r) for seq, _, user, item, r, _ in log
        ],
        "rating_lines": build_lines(3),
        "eval_ratings": [(*random_dirty_pair(), random_rating()) for _ in range(500)],
        "query_log": [
            (
                3 * n,
                rng.choice([0, 2, 3, 6, 9]),
                *random_dirty_pair(),
                rng.choice(notes),
            )
            for n in range(400)
        ],
        "query_lines": build_lines(2),
        "user_factors": build_factors(USERS),
        "item_factors": build_factors(ITEMS),
        "factor_updates": updates + rng.sample(updates, 10),
        "tile_picks": tile_picks + [(None, 4), (0, None), (-1, -1), (55, 55)],
    }


def nothing_usable() -> dict[str, list[tuple]]:
    """Build tables where every logged rating is null or a retraction and every line is malformed."""
    tables = awkward()
    log = [
        (*row[:4], None if row[0] % 2 else 0.0, row[5]) for row in tables["rating_log"]
    ]
    for name in "rating_lines", "query_lines":
        tables[name] = [(*row[:2], f"x{row[2]}") for row in tables[name]]
    return tables | {"rating_log": log}


def extremes() -> dict[str, list[tuple]]:
    """Build tables with boundary IDs and batch numbers, unusual file names and sparse line numbers."""
    tables = awkward(seed=7)
    batch_map = {0: -(2**31), 1: -(2**31), 2: -1, 6: 2**31 - 1, 9: 2**31 - 1}

    def remap_hot_ids(*keys: int | None) -> list:
        return [2**63 - 1 if key in (HOT_USER, HOT_ITEM) else key for key in keys]

    for name in "rating_log", "query_log":
        tables[name] = [
            (
                row_id - 2**63,
                batch_map.get(batch_no, 0),
                *remap_hot_ids(user, item),
                *rest,
            )
            for row_id, batch_no, user, item, *rest in tables[name]
        ]
    for name in "eval_ratings", "user_factors", "item_factors":
        tables[name] = [(*remap_hot_ids(*row[:-1]), row[-1]) for row in tables[name]]
    for name in "rating_lines", "query_lines":
        file_map = {"B.txt": "", "b.txt": "."}
        tables[name] = [
            (file_map.get(f, f), 1000 * n - 5000, text) for f, n, text in tables[name]
        ]
    return tables


BUILDERS = {
    "awkward": awkward,
    "empty": dict,
    "no_items": lambda: awkward()
    | {"item_factors": [], "factor_updates": [], "query_log": []},
    "no_users": lambda: awkward()
    | {"user_factors": [], "eval_ratings": [], "tile_picks": []},
    "nothing_usable": nothing_usable,
    "extremes": extremes,
}
