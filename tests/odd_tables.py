"""Small synthetic tables of edge-case rows. All data, including the malformed lines, is generated for the tests."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from corater.sources.tables import TABLE_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}

HOT_USER, HIT = 7, 10
ITEMS = [HIT, -(2**63), -3, 0, 2**63 - 1, *range(1, 9), *range(11, 38)]
USERS = [HOT_USER, -(2**63), -1, 0, 2**63 - 1, 5_000_000_000, *range(10, 70)]
GENRES = ["drama", "Drama", "comedy", "", "ｚ", "🌟", None]

# Edge cases for numeric parsing; only a few are valid integers or floats.
_EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "x",
        "NaN",
        "Infinity",
        "1e999",
        "1.5d",
        "0x10",
        "８",
        '"3"',
        "1 2",
        "--1",
        "9223372036854775808",
    ),
    *("3\r", "3\N{LINE SEPARATOR}", "\N{NO-BREAK SPACE}3", "\N{BYTE ORDER MARK}3"),
    *("3.0", "7.5E-1", "+4", " 007 ", "-0", ".5", "5."),
]

# Cutoff dates used by the jobs, plus one date before the Unix epoch.
_DAYS = [
    datetime(*day, tzinfo=UTC)
    for day in [(1969, 12, 31), *((2024, month, 1) for month in (2, 5, 8, 11, 12))]
]
_OFFSETS = [
    interval + timedelta(microseconds=delta_us)
    for interval in (
        timedelta(0),
        timedelta(minutes=30),
        timedelta(hours=1),
        timedelta(hours=24),
    )
    for delta_us in (-1, 0, 0, 1)
]


def write_rows(
    folder: Path, table: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write rows to a Parquet file with the schema of a service table. Missing columns are written as null."""
    folder.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in TABLE_COLUMNS[table].items()
        }
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema), folder / f"{file_name or table}.parquet"
    )


def write_empty_tables(folder: Path) -> str:
    for table in TABLE_COLUMNS:
        write_rows(folder, table, [])
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    generator = _TableGenerator(seed)
    for table in TABLE_COLUMNS:
        rows = getattr(generator, table)()
        generator.shuffle(rows)
        write_rows(folder, table, rows)
    return str(folder)


class _TableGenerator(random.Random):
    """Generate skewed test data, with one method per table.

    A third of the random rows belong to one hot user, and a third to one hot item.
    """

    def maybe(self, value, null_probability=0.05):
        return None if self.random() < null_probability else value

    def user(self):
        return HOT_USER if self.random() < 1 / 3 else self.choice(USERS)

    def item(self):
        return HIT if self.random() < 1 / 3 else self.choice(ITEMS)

    def grade(self):
        return self.choice([-1.0, 0.0, 1.0, 5.0, 5.0, 7.5, 8.0, 10.0])

    def instant(self):
        return self.choice(_DAYS) + self.choice(_OFFSETS)

    def pair(self):
        return {"user_id": self.maybe(self.user()), "item_id": self.maybe(self.item())}

    def rating(self):
        return (
            self.grade()
            if self.random() < 0.9
            else self.choice([None, math.nan, math.inf, -math.inf])
        )

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 30

    def spell(self, template, *fields):
        line = template.format(
            *(
                self.choice(_EDGE_CASE_FIELDS) if self.random() < 0.04 else field
                for field in fields
            )
        )
        return line[: self.randrange(len(line))] if self.random() < 0.03 else line

    def numbered(self, column, lines):
        lines = self.with_copies(lines)
        return [
            {"line_no": 3 * n, column: name, "line": line}
            for n, (name, line) in enumerate(lines)
        ]

    def rating_events(self):
        ratings = [{**self.pair(), "rating": self.rating()} for _ in range(700)]
        similar = [
            (user, item) for user in range(100, 106) for item in ITEMS[: 10 + user % 3]
        ]
        chain = [
            (200 + 2 * n + copy, 100 + n + step)
            for n in range(12)
            for copy in (0, 1)
            for step in (0, 1)
        ]
        isolated = [(300, 300)]
        ratings += [
            {"user_id": user, "item_id": item, "rating": self.grade()}
            for user, item in similar + chain + isolated
        ]
        events = []
        for event_id, row in enumerate(ratings):
            event_time = self.instant()
            timestamps = {
                "rated_at": self.maybe(event_time),
                "received_at": event_time + self.choice(_OFFSETS),
            }
            events.append(
                {
                    "event_id": event_id,
                    **row,
                    **timestamps,
                    "review": self.choice([None, "", "é\n🌟" * 50]),
                }
            )
        return self.with_copies(events)

    def rating_changes(self):
        def make_change():
            return {
                "removed": self.random() < 0.4,
                "changed_at": self.instant(),
                "batch_no": self.choice([-1, 0, 5]),
            }

        changes = [
            {"change_id": n, **self.pair(), "rating": self.rating(), **make_change()}
            for n in range(300)
        ]
        return self.with_copies(changes)

    def impressions(self):
        def make_impression():
            slot = self.maybe(self.randint(1, 5))
            return {
                "slot": slot,
                "shown_at": self.instant(),
                "opened": self.maybe(self.random() < 0.3),
            }

        return self.with_copies(
            [
                {"impression_id": n, **self.pair(), **make_impression()}
                for n in range(500)
            ]
        )

    def genres(self):
        return self.maybe(self.choices(GENRES, k=self.randrange(4)), 0.2)

    def members(self):
        users = [*USERS[:-10], 100, 200, 300, 998, 999]
        return [
            {
                "user_id": u,
                "joined_at": self.maybe(self.instant()),
                "muted_genres": self.genres(),
            }
            for u in users
        ]

    def list_requests(self):
        def make_request():
            basket = self.maybe(
                self.choices([*ITEMS, None, 300, 12345], k=self.randrange(5))
            )
            return {
                "top_k": self.choice([None, -1, 0, 1, 3, 2**31 - 1]),
                "basket": basket,
            }

        return [
            {"request_id": n, "user_id": self.maybe(self.user()), **make_request()}
            for n in range(60)
        ]

    def titles(self):
        def make_flags():
            return {
                name: self.choice([True, True, False, None])
                for name in ("available", "featured")
            }

        return [
            {"item_id": item, "genres": self.genres(), **make_flags()}
            for item in [*ITEMS[:-5], 100, 101, 102, 999]
        ]

    def rating_lines(self):
        templates = [
            "{},{},{}",
            "{}\t{}\t{}",
            "{},{}\t{},a note, with\ttabs",
            " {} , {} , {} ,",
        ]
        raw_lines = [
            self.spell(self.choice(templates), self.user(), self.item(), self.grade())
            for _ in range(500)
        ]
        lines = [
            (self.choice(["a.csv", "A.csv", "a b/é=1"]), line) for line in raw_lines
        ]
        lines += [("", f"{user},{self.item()},{self.grade()}") for user in USERS[:20]]
        return self.numbered(
            "file_name",
            [*lines, ("loner.csv", "300,300,5"), ("header.csv", "user,item,rating")],
        )

    def catalog_lines(self):
        lines = (
            [f"{item},title" for item in [*ITEMS[:-6], HIT, 5, 5, 998, 999]]
            + _EDGE_CASE_FIELDS
            + ["11\ttitle"]
        )
        return [{"line_no": n, "line": line} for n, line in enumerate(lines)]

    def stage_lines(self):
        def make_history():
            entries = (
                self.spell("{}:{}", self.item(), self.grade())
                for _ in range(self.randint(1, 9))
            )
            return self.spell("{}\t", self.user()) + ",".join(entries)

        long_history = "1\t" + ",".join(f"{self.item()}:1" for _ in range(300))
        lines = [
            ("user_vectors", line)
            for line in [
                *(make_history() for _ in range(80)),
                long_history,
                "1\t2:3,",
                "1\t",
            ]
        ]
        for _ in range(200):
            lines.append(
                (
                    "item_ratings",
                    self.spell("{}\t{}:{}", self.item(), self.user(), self.grade()),
                )
            )
            for folder in ("partials", "scores", "Scores"):
                lines.append(
                    (
                        folder,
                        self.spell(
                            "{}\t{},{}", self.user(), self.item(), self.grade() / 3
                        ),
                    )
                )
        return self.numbered("folder", lines)

    def model_lines(self):
        pairs = [(self.item(), self.item()) for _ in range(400)] + [
            (item, item) for item in ITEMS[3:]
        ]
        lines = [
            ("cooccurrence", self.spell("{}:{}\t{}", *pair, self.randint(-1, 9)))
            for pair in pairs
        ]
        lines += [
            ("weights", self.spell("{}:{}\t{}", *pair, self.grade() / 7))
            for pair in pairs
        ]
        return self.numbered("folder", lines)

    def orders(self):
        return [
            {"o_orderkey": order, "o_custkey": self.maybe(self.randrange(40))}
            for order in range(120)
        ]

    def lineitem(self):
        def make_line_item():
            order_key = 0 if self.random() < 1 / 3 else self.randrange(130)
            part_key = HIT if self.random() < 1 / 3 else self.randrange(90)
            return {"l_orderkey": order_key, "l_partkey": self.maybe(part_key)}

        return self.with_copies([make_line_item() for _ in range(700)])
