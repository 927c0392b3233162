"""Test dataset builders. All data, including the malformed lines, is synthetic."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.sources.tables import SCHEMAS, table_path

LARGE_ID = 10**17
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "array<int>": pa.list_(pa.int32()),
}


def write_tables(data_dir, tables) -> str:
    """Write every table in SCHEMAS as Parquet. Tables omitted from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))
    return str(data_dir)


def numbered(rows) -> list[tuple]:
    """Prefix each row or line with an increasing, non-contiguous line_no that starts below zero."""
    return [
        (index * index - 50, *(row if isinstance(row, tuple) else (row,)))
        for index, row in enumerate(rows)
    ]


def make_adjacency_lines(edges) -> list[tuple]:
    """Build `hero_graph` rows with one line per edge."""
    return numbered(f"{src} {dst}" for src, dst in edges)


def _maybe_null(rng, value, null_rate=0.02):
    return None if rng.random() < null_rate else value


def _events(rng, count):
    """Yield skewed (user, movie, timestamp) rows: one user and one movie each get about a third."""
    for _ in range(count):
        user_id = (
            LARGE_ID
            if rng.random() < 1 / 3
            else LARGE_ID + int(150 * rng.random() ** 1.5)
        )
        movie_id = (
            50 if rng.random() < 1 / 3 else LARGE_ID + int(40 * rng.random() ** 2)
        )
        yield user_id, movie_id, 1_696_118_400 + 900 * rng.randint(-100, 30)


def _generate_ratings(rng):
    rows = []
    for user_id, movie_id, rated_at in _events(rng, 7000):
        rating = rng.choice([4, 5] if movie_id % 3 else [1, 3, 4, 5])
        rating = rng.choice([-1, 0, 6]) if rng.random() < 0.005 else rating
        rows.append(
            tuple(
                _maybe_null(rng, value, 0.01)
                for value in (user_id, movie_id, rating, rated_at)
            )
        )
    rows += [
        (-3, -9, 5, -1),
        (-3, 50, 2, 10**10),
        (None, None, None, None),
        (1, 7, 0, 0),
    ]
    rows += [(1, 8, None, 0), (1, 9, 3, 9_999_999_999), (2, 8, 4, 5), (2, 9, None, 5)]
    return numbered(rows + rows[:1] * 300)


def _generate_feed(rng):
    ratings = ["4", "4.0", "4.5", "5", " 5 "]
    lines = [f"{u}::{m}::{rng.choice(ratings)}::{t}" for u, m, t in _events(rng, 3000)]
    lines += [
        None,
        "",
        "  ",
        "\t",
        "1::2",
        "user::movie::rating::time",
        "1::2::x",
        "1::2::3.",
    ]
    lines += [
        "007:: 50 ::3",
        "7::50::2::soon",
        "7::8::0::12345678901",
        "7::9::1::5::extra",
    ]
    lines += [
        "1:::2::3",
        "1::2::3:::4",
        f"{'9' * 19}::1::1",
        "-1::2::3",
        "١::2::3",
        "1::2::.5",
    ]
    rng.shuffle(lines)
    return numbered(lines)


def _generate_movies(rng):
    titles = ['"Quo" Vata (1994)', "  Émur (2001) ", None, "   ", "A|B (19x4)"]
    titles += ["Ωmega (1999)", 'o"']
    dates = ["04-Nov-2018", "4-Feb-2020", "30-Feb-2020", "1999", "04-NOV-2018", None]
    flags = [None, [], [1, None, 2, 1], [1] * 21]
    flags += [[int(rng.random() < 0.15) for _ in range(19)] for _ in range(9)]
    ids = [50, 3, *range(LARGE_ID, LARGE_ID + 35)]
    return [
        (
            movie_id,
            titles[i % len(titles)],
            dates[i % len(dates)],
            None,
            "u",
            flags[i % len(flags)],
        )
        for i, movie_id in enumerate(ids)
    ]


def _generate_graph(rng):
    ids = [14, 5306, *range(LARGE_ID, LARGE_ID + 70)]
    lines = []
    for _ in range(120):
        index = rng.randrange(len(ids))
        src = 5306 if rng.random() < 1 / 3 else ids[index]
        candidates = [
            hero for hero in ids[index // 9 * 9 :][:9] if (src, hero) != (5306, 14)
        ]
        lines.append(
            " ".join(map(str, [src, *rng.choices(candidates, k=rng.randint(0, 9))]))
        )
    lines += [
        f"{LARGE_ID + 20} 100",
        *(f"{hero}\t{hero + 1} " for hero in range(100, 110)),
    ]
    lines += [
        None,
        "",
        " ",
        "# 1 2",
        "1 x",
        f"1 {'9' * 19}",
        " 0200  201",
        "300",
        "301 301",
    ]
    lines += [f"{LARGE_ID + 1} 14 14", f"{LARGE_ID + 2} 14", f"14 {LARGE_ID + 3}"]
    rng.shuffle(lines)
    return numbered(lines)


def _generate_weather(rng):
    types = ["TMIN"] * 5 + ["TMAX", "PRCP", "SNOW", "GTMIN", "tmin", "TMIN "]
    return numbered(
        (
            rng.choice(["HOT", "HOT", "A,1", ' B"', "c", "Ö"]),
            datetime.date(2024, 1, 15) + datetime.timedelta(rng.randrange(60)),
            rng.choice(types),
            _maybe_null(rng, rng.randint(-20, 8) * 10),
            "S" if rng.random() < 0.05 else None,
        )
        for _ in range(1500)
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small tables with 64-bit IDs, hot keys, duplicates, nulls and malformed lines."""
    rng = random.Random(1)
    names = [None, "Ann", 'Bo "B", Jr', " Cy ", "Ди", "back\\slash", "😀", "￮"]
    ages = [30, 30, 30, -1, 0, 13, 19, 20, 140, None]
    people = [
        (
            LARGE_ID + i // 2,
            rng.choice(names),
            rng.choice(ages),
            _maybe_null(rng, rng.randrange(500)),
        )
        for i in range(300)
    ]
    people_lines = [
        ",".join("" if value is None else str(value) for value in row) for row in people
    ]
    people_lines += [
        None,
        "",
        "id,name,age,friends",
        "x,,15,-7",
        "+1, a , 15 ,+2,more",
        "1,a,15.0,2",
    ]
    people_lines += [f"1,a,77,{'9' * 18}"] * 12 + ["1,a,78,-1", "1,a,78,-2"]
    vocabulary = [
        "the",
        "the",
        "The",
        "Café",
        "caf",
        "it's",
        "a_b",
        "42",
        "é",
        "жук",
        "éx",
    ]
    return {
        "ratings": _generate_ratings(rng),
        "rating_lines": _generate_feed(rng),
        "movies": _generate_movies(rng),
        "title_lines": numbered(
            [f"{LARGE_ID + i % 30}::Tïtle {i} ::g|h" for i in range(45)]
            + ["50::Old", '﻿050::"New', None, "", "# note", "7", "8::", "9:é:Joined"]
        ),
        "genres": [(i, f"genre {i}") for i in range(19)],
        "viewers": [
            (
                user_id,
                rng.choice(ages),
                _maybe_null(rng, rng.choice("FMX")),
                "cook",
                _maybe_null(rng, "01"),
            )
            for user_id in range(LARGE_ID, LARGE_ID + 140)
        ],
        "people": people + people[:20],
        "people_lines": numbered(people_lines),
        "weather": _generate_weather(rng),
        "book_lines": numbered(
            [
                (LARGE_ID + i % 7 // 2, ", ".join(rng.choices(vocabulary, k=i % 5)))
                for i in range(40)
            ]
            + [(1, None), (2, "..."), (3, "long " * 8000 + "end")]
        ),
        "hero_graph": _generate_graph(rng),
        "hero_names": [(LARGE_ID + i // 2, rng.choice(names)) for i in range(20, 160)]
        + [
            (5306, "Zed"),
            (5306, 'A "B" C'),
            (300, None),
            (300, ""),
            (300, "Solo"),
            (None, "Lost"),
        ],
    }
