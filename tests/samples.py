"""Raw test rows. All records, including the corrupt values, are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import count

from ludolake.schemas import DELIVERIES, RAW_COLUMNS

SECONDS_PER_DAY = 86_400

_ROW_IDS = count(1)


def to_epoch_seconds(day: str) -> int:
    return int(datetime.fromisoformat(day).replace(tzinfo=UTC).timestamp())


def review(**overrides: object) -> dict:
    """Build a valid ``reviews_l`` row and apply the given overrides."""
    row_id = next(_ROW_IDS)
    row = {
        "row_id": row_id,
        "app_id": 1,
        "app_name": "Moss Garden",
        "review_id": row_id,
        "language": "english",
        "review": "calm and green",
        "text_created": to_epoch_seconds("2023-05-01"),
        "text_updated": to_epoch_seconds("2023-05-01"),
        "recommended": True,
        "votes_helpful": 1,
        "votes_funny": 0,
        "received_for_free": False,
        "written_during_early_access": False,
        "author_steamid": 7,
        "author_playtime_at_review": 120.0,
        **overrides,
    }
    return {key: None if value is None else str(value) for key, value in row.items()}


def short_review(**overrides: str | None) -> dict:
    """Build a valid ``reviews_s`` row and apply the given overrides."""
    row = {
        "playerid": "7",
        "gameid": "1",
        "review": "fine",
        "helpful": "0",
        "funny": "0",
    }
    return {**row, "posted": "2023-05-01", **overrides}


def listing(
    gameid: str = "1", title: str = "Moss Garden", **overrides: str | None
) -> dict:
    row = {
        "gameid": gameid,
        "title": title,
        "genres": "['Puzzle']",
        "release_date": "2020-01-02",
    }
    return {**row, **overrides}


def price(usd: str | None, day: str = "2024-01-01", gameid: str = "1") -> dict:
    return {"gameid": gameid, "usd": usd, "date_acquired": day}


def csv_line(values: Sequence[str | None]) -> str:
    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        is_plain = value and not set(value) & set('",\r\n')
        return value if is_plain else '"' + value.replace('"', '""') + '"'

    return ",".join(map(format_field, values))


def csv_text(table: str, rows: Sequence[dict], line_end: str = "\n") -> str:
    columns = RAW_COLUMNS[table]
    lines = [
        csv_line(columns),
        *(csv_line([row.get(c) for c in columns]) for row in rows),
    ]
    return line_end.join(lines) + line_end


def delivery(
    file_id: int, table: str, content: str | Sequence[dict], name: str = ""
) -> dict:
    return {
        "file_id": file_id,
        "target_table": table,
        "file_name": name or f"{file_id}.csv",
        "delivered_at": datetime(2025, 1, 1),
        "content": content if isinstance(content, str) else csv_text(table, content),
    }


_BAD_DATES = (
    "2023",
    "2023-02-30",
    "2023-01-05 08:30:00",
    "0000-01-01",
    "\t2023-1-5\n",
    "soon",
)
_BAD_NUMBERS = (
    "0",
    "-1.00",
    "1,199.00",
    " 5e0 ",
    "1f",
    "NaN",
    "1e999",
    "Free",
    ".5",
    "$9.99",
)
_BAD_VOTES = (
    "1000",
    "1001",
    "-3",
    "12.0",
    "1,000",
    " +4 ",
    "4294967295",
    "-4294967295",
)
_BAD_FLAGS = ("T", " false\n", "1", "0", "yes", "TRUE")
_BAD_EPOCHS = ("1670770644.0", "999999999999", " 1672531199 ", "-1", "2023-10-18")
_BAD_LISTS = (
    "[]",
    " [ 'RPG' , 'RPG' ] ",
    "['RPG', null]",
    "['RPG', None]",
    '["Hero\'s Journey", "RPG"]',
    "['Hero\\'s, Journey', ' ']",
    "[['RPG']]",
    "['[RPG]', 7, true]",
    "['RPG'] x]",
    "['RPG',]",
    "['RPG",
)
_BAD_LIBRARIES = (
    "[]",
    "[null]",
    '[ 1, "2" , 2.5,1 ]',
    "[1, 2",
    "[true]",
    "[3000000000]",
    "[01]",
)
_REQUIREMENTS = (
    "RAM: 512 MB",
    " ram:6gb",
    "Disk: 1.5 GB free",
    "RAM: some",
    "CPU: 2.2 GHz",
)
_HEADINGS = ("About This Game\n\t\t", "about this game\n", "About This Game\n" * 2)
_TITLES = (
    "Moss Garden",
    "Éclair Run",
    "Iron Tide",
    "Iron Tide II",
    "Go",
    "星の庭",
    "Deep 🙂 Sea",
)
_WORDS = (
    "Good",
    "BAD",
    "slow,",
    '"quoted"',
    "a\r\nb",
    "Ёлка",
    "好玩",
    "back\\slash",
    "x2y",
)


class _DirtyDataGenerator:
    """Generates rows with skewed, low-cardinality keys and some dirty values in every column."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._between = self._random.randint
        self._row_ids = count(3, 7)

    def _usually(
        self, value: object, dirty_values: Sequence[str] = (), dirty_rate: float = 0.05
    ) -> str | None:
        return (
            self._pick([None, "", *dirty_values])
            if self._random.random() < dirty_rate
            else str(value)
        )

    def _key(self, max_offset: int, first: int = 1) -> str | None:
        key = (
            first
            if self._random.random() < 1 / 3
            else first + self._between(1, max_offset)
        )
        return self._usually(key, (f"0{key}", f" {key}"))

    def _game(self) -> str | None:
        return self._key(24)

    def _player(self) -> str | None:
        return self._key(60, first=83100000000000001)

    def _day(self) -> str | None:
        day = f"{self._between(2023, 2024)}-{self._between(1, 12):02}-0{self._between(1, 2)}"
        return self._usually(day, _BAD_DATES, 0.15)

    def _title(self) -> str | None:
        title = self._pick(_TITLES) + self._pick(["", "", " 3", " 4", " Deluxe"])
        variants = (
            title.upper(),
            f" {title}\t",
            title.replace(" ", "  "),
            title[1:],
            f"x{title}y",
        )
        return self._usually(title, variants, 0.4)

    def _list(self, items: Sequence[str]) -> str | None:
        return self._usually(
            self._random.sample(items, self._between(1, 2)), _BAD_LISTS, 0.3
        )

    def _genres(self) -> str | None:
        return self._list(["RPG", "Puzzle", "Café", "rpg"])

    def _text(self) -> str | None:
        return self._usually(
            " ".join(self._random.choices(_WORDS, k=self._between(1, 5)))
        )

    def _amount(self) -> str | None:
        return self._usually(
            self._pick([4.99, 9.99, 10, 19.98, 20, 30]), _BAD_NUMBERS, 0.2
        )

    def _votes(self) -> str | None:
        return self._usually(self._between(0, 3), _BAD_VOTES, 0.1)

    def _flag(self) -> str | None:
        return self._usually(self._random.random() < 0.5, _BAD_FLAGS, 0.1)

    def _epoch(self) -> str | None:
        base_epoch = (
            to_epoch_seconds("2022-12-31") + self._between(0, 20) * 29 * SECONDS_PER_DAY
        )
        return self._usually(base_epoch + self._between(0, 4) * 1_800, _BAD_EPOCHS)

    def games_list(self) -> tuple:
        studios = [f"Studio {number}" for number in range(150)]
        studio_lists = self._list(studios), self._list(studios)
        languages = self._list(["English", "GERMAN", "Polish"])
        return (
            self._game(),
            self._title(),
            *studio_lists,
            self._genres(),
            languages,
            self._day(),
        )

    def players(self) -> tuple:
        country = self._pick(["Ardovia", "Côte d'Ambrel", "Ürland"])
        country = self._usually(country, ["ARDOVIA"], 0.3)
        return self._player(), country, self._day()

    def game_prices(self) -> tuple:
        return self._game(), *(self._amount() for _ in range(5)), self._day()

    def purchased_games(self) -> tuple:
        library = [self._between(1, 28) for _ in range(self._between(1, 12))]
        return self._player(), self._usually(json.dumps(library), _BAD_LIBRARIES, 0.25)

    def reviews_s(self) -> tuple:
        votes = (self._votes() for _ in range(3))
        return (
            self._key(90),
            self._player(),
            self._game(),
            self._text(),
            *votes,
            self._day(),
        )

    def reviews_m(self) -> tuple:
        labels = (
            "Recommended",
            "Not Recommended",
            "\tRECOMMENDED ",
            "not  recommended",
            "0",
        )
        metrics = self._amount(), self._votes(), self._votes()
        recommendation = self._usually(self._pick(labels))
        return (
            self._text(),
            *metrics,
            recommendation,
            self._day(),
            self._title(),
            self._key(9),
        )

    def games_description(self) -> tuple:
        heading = self._pick(_HEADINGS)
        dirty_dates = (
            "7 mar, 2021",
            "31 Feb, 2020",
            "7 March, 2021",
            " 7 Mar, 2021",
            "Q3 2016",
        )
        valid_date = f"0{self._between(1, 9)} Sep, 202{self._between(1, 4)}"
        release_date = self._usually(valid_date, dirty_dates, 0.3)
        label = self._usually(self._pick(["Liked", "Divisive"]))
        descriptions = self._text(), self._usually(f"{heading}{self._text()}")
        requirements = self._list(_REQUIREMENTS), self._list(_REQUIREMENTS)
        return (
            self._title(),
            *descriptions,
            self._genres(),
            *requirements,
            release_date,
            None,
            None,
            label,
        )

    def reviews_l(self) -> tuple:
        language = self._usually(
            self._pick(["english", "german", "czech"]), ["German", " polish"]
        )
        metadata = (
            str(next(self._row_ids)),
            self._game(),
            self._title(),
            self._key(300),
            language,
        )
        content = self._text(), self._epoch(), self._epoch(), self._flag()
        votes = (self._votes() for _ in range(4))
        flags = (self._flag() for _ in range(3))
        counters = (
            self._usually(self._between(0, 90), _BAD_NUMBERS, 0.1) for _ in range(6)
        )
        return *metadata, *content, *votes, *flags, self._player(), *counters

    def rows(self, table: str, num_rows: int) -> list[dict]:
        make_row = getattr(self, table)
        rows = [
            dict(zip(RAW_COLUMNS[table], make_row(), strict=False))
            for _ in range(num_rows)
        ]
        duplicates = self._random.sample(rows, num_rows // 10)
        return rows + [
            {**row, "row_id": str(next(self._row_ids))} for row in duplicates
        ]

    def deliveries(self) -> list[dict]:
        contents = [("Players", "playerid\n1\n")]
        for table in RAW_COLUMNS:
            valid = [
                csv_text(table, self.rows(table, 25), line_end)
                for line_end in ("\n", "\r\n", "\n")
            ]
            invalid = [
                "",
                csv_text(table, []),
                valid[0] + '"cut',
                valid[0] + "\n",
                valid[1] + "1",
            ]
            contents += [
                (table, text) for text in (*valid, valid[0], valid[2][:-1], *invalid)
            ]
        self._random.shuffle(contents)
        return [
            delivery(index * 10, table, content, name=f"{table}.csv")
            for index, (table, content) in enumerate(contents)
        ]


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a small, complete dataset with nulls, duplicates, hot keys and values that fail a load."""
    generator = _DirtyDataGenerator(seed)
    row_counts = {
        "games_list": 60,
        "games_description": 30,
        "game_prices": 400,
        "reviews_l": 1_500,
    }
    tables = {
        table: generator.rows(table, row_counts.get(table, 150))
        for table in RAW_COLUMNS
    }
    return {**tables, DELIVERIES: generator.deliveries()}
