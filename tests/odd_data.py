"""Small test tables that cover edge cases. All data is synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from maltmatch.sources.dataset import REVIEW_COLUMNS, SCHEMAS

TABLE_SCHEMAS = {**SCHEMAS, "review_files": "file_no long, content binary"}

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

# The first value in each list is a hot key that appears in about a third of the rows.
BEER_IDS = [9, -3, 0, 2**63 - 1, 2**53 + 1, *range(10, 130, 2)]
USER_IDS = [7, -1, 0, 2**62, *range(100, 190)]
PROFILE_NAMES = [
    "hot",
    "",
    " ",
    "Hot",
    "hot ",
    "beer:9",
    "9",
    "a,b",
    "ünï",
    "\uffff",
    "🍺",
]
PROFILE_NAMES += [f"taster{i}" for i in range(30)]

_EDGE_CASE_SCORES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 9.0, 3.3]
_EDGE_CASE_NUMERIC_STRINGS = [
    "",
    "NaN",
    "inf",
    "4d",
    '"4"',
    " 4 ",
    "+3.5",
    "4.",
    ".5",
    "35e-1",
    "1e999",
    "0x4",
]


def write_edge_case_tables(output_dir: Path, seed: int = 5, regulars: int = 0) -> str:
    """Write all tables, adding ``regulars`` profiles whose reviews follow a latent factor model."""
    generator = _TableGenerator(seed)
    for table_name in TABLE_SCHEMAS:
        rows = getattr(generator, table_name)()
        if table_name == "beer_reviews":
            rows += generator.learnable_reviews(regulars)
        generator.shuffle(rows)
        write_table(output_dir, table_name, rows)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for table_name in TABLE_SCHEMAS:
        write_table(output_dir, table_name, [])
    return str(output_dir)


def write_table(
    output_dir: Path, table_name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, output_dir / f"{file_name or table_name}.parquet", row_group_size=200
    )


class _TableGenerator(random.Random):
    """Seeded row generator with one method per table, named after that table."""

    def key(self, values: list):
        draw = self.random()
        return (
            None if draw < 0.03 else values[0] if draw < 0.36 else self.choice(values)
        )

    def scores(self) -> list:
        if self.random() < 0.06:
            return [self.choice([0.0, 0.0, -1.0])] * 5
        return [
            (
                self.choice(_EDGE_CASE_SCORES)
                if self.random() < 0.02
                else self.randint(2, 10) / 2
            )
            for _ in range(5)
        ]

    def score_texts(self) -> list[str]:
        return [
            (
                self.choice(_EDGE_CASE_NUMERIC_STRINGS)
                if self.random() < 0.04
                else str(score)
            )
            for score in self.scores()
        ]

    def time(self) -> datetime:
        """Return a timestamp near a daylight saving time transition, often exactly at midnight."""
        day = datetime(2023, 2, 27) + timedelta(days=self.randrange(40))
        return day + timedelta(hours=self.choice([0, 0, 2.5, 24 * self.random()]))

    def parameters(self) -> tuple:
        if self.random() < 0.3:
            return self.choice(
                [(0.0, [0.0] * 6), (0.25, [0.5, -0.25, 0.0, 0.125, 0.0, 0.25])]
            )
        return round(self.gauss(0, 0.3), 4), [
            round(self.gauss(0, 0.4), 4) for _ in range(6)
        ]

    def beer_ratings(self) -> list[tuple]:
        return [
            (3 * i - 50, *self.scores(), self.key(USER_IDS), self.key(BEER_IDS))
            for i in range(1500)
        ]

    def beer_reviews(self) -> list[tuple]:
        beer_names = [None, "", "Pale", "pale", "Pale ", "Two\nLines", "Kölsch"]
        rows = [
            (
                self.key(BEER_IDS),
                self.choice(beer_names),
                self.key(PROFILE_NAMES),
                *self.scores(),
                self.time(),
            )
            for _ in range(800)
        ]
        rows += rows[:50] + [(*row[:-1], None) for row in rows[50:70]]
        return [(2 * i - 9, *row) for i, row in enumerate(rows)]

    def learnable_reviews(self, num_profiles: int) -> list[tuple]:
        """Generate reviews from user and beer biases, one latent factor, and Gaussian noise."""
        beer_params = {
            1000 + i: (self.gauss(0, 0.6), self.gauss(0, 0.7))
            for i in range(num_profiles // 2)
        }
        rows = []
        for profile_index in range(num_profiles):
            user_bias = self.gauss(0, 0.6)
            user_factor = self.gauss(0, 0.7)
            for beer_id in self.sample(sorted(beer_params), self.randint(1, 40)):
                mean_score = (
                    3.2
                    + user_bias
                    + beer_params[beer_id][0]
                    + user_factor * beer_params[beer_id][1]
                )
                scores = [round(2 * self.gauss(mean_score, 0.3)) / 2 for _ in range(5)]
                rows.append(
                    (beer_id, "Lager", f"regular{profile_index}", *scores, self.time())
                )
        self.shuffle(rows)
        return [(10_000 + i, *row) for i, row in enumerate(rows)]

    def rating_lines(self) -> list[tuple]:
        def generate_id_field(values: list, edge_cases: list[str]) -> str:
            key = self.choice(edge_cases) if self.random() < 0.1 else self.key(values)
            return "" if key is None else str(key)

        lines = [
            "",
            "\r",
            "4;4;4;4;4;1;9",
            "4,4,4",
            "4,4,4,4,4,7,10\r\r",
            "4,4,4,4,4,a\rb,12",
        ]
        for _ in range(500):
            ids = generate_id_field(
                USER_IDS, ["007", "guest", " 7", "555"]
            ), generate_id_field(BEER_IDS, ["09", " 10", "x", "777"])
            suffix = self.choice(["", "", "\r", ',"stray', ",,"])
            lines.append(",".join([*self.score_texts(), *ids]) + suffix)
        return [(5 * i, line) for i, line in enumerate(lines + lines[10:30])]

    def catalog_lines(self) -> list[tuple]:
        lines = [f"{beer_id},Pale\r" for beer_id in BEER_IDS[:-5]] + [
            "beer_id,beer_name",
            "",
            "009,Renamed",
            ' 10 ,"Stout, ""Oak"" Aged"\r',
            "12,",
            "14",
            '16,"Broken',
            '18,"Broken" too',
            '20,6" Ale',
            "22,Cut, here",
            '"24", 黒ビール ',
            "26.0,Not an integer",
            "99999999999999999999,Too large",
            '28,"' + 'long "" ' * 5000 + '"',
        ]
        return list(enumerate(lines))

    def review_files(self) -> list[tuple]:
        files = []
        for file_index in range(8):
            header = [*REVIEW_COLUMNS, "beer_style"][file_index == 3 :]
            self.shuffle(header)
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
            writer.writerow(header)
            for _ in range(150 if file_index == 0 else 40):
                beer_name = self.choice(
                    ["", "Märzen", 'The "Dry", One', "Three\n\nLines\n", " pad "]
                )
                profile_name = self.key([name for name in PROFILE_NAMES if name <= "ÿ"])
                values = [
                    self.key([*BEER_IDS, "n/a", "1.5"]),
                    beer_name,
                    profile_name,
                    *self.score_texts(),
                ]
                record = dict(zip(REVIEW_COLUMNS, values))
                fields = [record.get(column) for column in header]
                writer.writerow(
                    self.choice([fields] * 20 + [fields[:-1], [*fields, "x"], []])
                )
            content = buffer.getvalue()
            files.append(
                (content.rstrip() if file_index % 2 else content).encode("latin-1")
            )
        return [
            (7 * i - 8, content)
            for i, content in enumerate([*files, files[1], b"", b"\n\n"])
        ]

    def reviewers(self) -> list[tuple]:
        return [
            (user_id, self.key(PROFILE_NAMES)) for user_id in [*USER_IDS[:-4], 555, 556]
        ]

    def rec_requests(self) -> list[tuple]:
        rows = [
            (
                request_id,
                self.time(),
                self.choice([self.key([*USER_IDS, 555, 999]), None]),
                self.choice([self.key([*PROFILE_NAMES, "stranger"]), None]),
                *[self.choice([1, 2] * 15 + [None, 0, 3, -1]) for _ in range(4)],
            )
            for request_id in range(90)
        ]
        unknown_user_rows = [(90, self.time(), 999, "stranger", 1, 2, 1, 2)]
        return rows + unknown_user_rows + rows[:5] + rows[:1] * 40

    def user_factors(self) -> list[tuple]:
        return [(name, *self.parameters()) for name in [*PROFILE_NAMES[:-6], "idle"]]

    def beer_factors(self) -> list[tuple]:
        return [(beer_id, *self.parameters()) for beer_id in [*BEER_IDS[:-4], 5000]]
