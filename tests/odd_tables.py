"""Small edge-case tables with skewed keys, duplicates, ties, nulls, NaNs and malformed lines.

All names, log lines and malformed texts are synthetic test data.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmatch.schemas import MOVIE_TEXT_COLUMNS

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
RECS_TYPE = pa.list_(pa.struct({"mid": LONG, "score": DOUBLE}))
COLUMN_TYPES = {
    "movies": {"mid": LONG, **dict.fromkeys(MOVIE_TEXT_COLUMNS, TEXT)},
    "ratings": {"uid": LONG, "mid": LONG, "score": DOUBLE, "ts": LONG},
    "movie_tags": {"uid": LONG, "mid": LONG, "tag": TEXT, "ts": LONG},
    "accounts": {"username": TEXT, "uid": LONG, "is_first": pa.bool_()}
    | {"created_ms": LONG, "pref_genres": pa.list_(TEXT)},
    "import_lines": {"file_name": TEXT, "line": TEXT},
    "service_log": {"seq": LONG, "line": TEXT},
    "rating_topic": {"seq": LONG, "payload": TEXT},
    "service_calls": {"seq": LONG, "called_ms": LONG, "route": TEXT, "username": TEXT}
    | {"uid": LONG, "mid": LONG, "score": DOUBLE, "arg": TEXT},
    "movie_vectors": {"mid": LONG, "features": pa.list_(DOUBLE)},
    "user_vectors": {"uid": LONG, "features": pa.list_(DOUBLE)},
    "movie_neighbours": {"mid": LONG, "recs": RECS_TYPE},
    "user_lists": {"uid": LONG, "offline_recs": RECS_TYPE, "stream_recs": RECS_TYPE},
}

MIDS = [*range(1, 61), 0, -7, 2**40, 2**63 - 1]
UIDS = [*range(1, 25), 2112, -5, -(2**63), 2**35]
USERNAMES = [*(f"user{n}" for n in range(26)), "Aa", "USER1", "user1 ", "", "zoë 🎬"]
SIGNUP_USERNAMES = [
    "abc",
    "BB",
    "polygenelubricants",
    "AaAa",
    "BBBB",
    "🎬 fan",
    " ",
    "user1",
    None,
]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
STAR_RATINGS = [0.5, 1.0, 2.5, 3.0, 3.0, 3.5, 4.0, 4.5, 5.0, 5.0, 3.25, 0.0, -0.5, 7.0]
REQUEST_SCORES = [1.0, 6.0, 7.0, 7.25, 10.0, -7.25, -0.001, 0.0]
SIMILARITIES = [0.65, 0.7, 0.7, 0.75, 0.8, 0.9, 0.9, 0.95]
TIMESTAMPS = [
    None,
    -86_401,
    0,
    1_577_835_000,
    1_577_835_000_999,
    1_706_745_599,
    1_706_745_600,
    10**11,
]
WORDS = "harbor Harbor light night pilot the the the of of café 映画 42 don't 𝒜rt x² a_b".split()
TAGS = [
    "b",
    "a",
    "B",
    "",
    " slow burn ",
    "x|y",
    "a,b",
    '"odd"',
    "🎬",
    "￮",
    "night pilot",
]
GENRE_TEXTS = [
    "Drama",
    "Drama|Comedy",
    "Comedy|Drama",
    "Action|Sci-Fi",
    "Science Fiction|War",
] * 2
GENRE_TEXTS += [
    "MUSICAL",
    "Drama|drama",
    "|Crime||Horror|",
    " Tv movie",
    "Post-War\tRomance",
]
GENRE_TEXTS += ["||", "", None]
ISSUE_DATES = [
    "March 3, 2001",
    "march 03, 2001",
    "SEPTEMBER 1, 1990",
    "February 29, 2020",
    "",
    None,
]
ISSUE_DATES += [
    "February 30, 2001",
    "Mar 3, 2021",
    "March 3, 2022\n",
    " May 1, 2023",
    "2024-01-01",
]
EDGE_CASE_INTEGERS = [
    "x12",
    "12.0",
    " 12",
    "",
    "9223372036854775808",
    "١٢",
    "+12",
    "012",
    "\ufeff12",
]
EDGE_CASE_DECIMALS = ["3,5", "NaN", "Infinity", "1e999", "3.5f", "0x1p2", "."]
EDGE_CASE_DECIMALS += [" 4.5\t", "+.5", "5.", "35e-1"]
EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0] * 31,
    [0.0] * 32,
    [None] * 32,
    [math.nan] * 32,
    [-1.0] * 32,
]
GENRE_PREFERENCES = [
    "Drama",
    "Science fiction",
    "Tv movie",
    "War",
    "drama",
    " Drama",
    "",
    None,
]
GENRE_CHOICE_ARGS = [
    "Drama",
    "War,Comedy",
    "Science fiction,,",
    ",Drama",
    ",",
    "",
    " Drama",
]
MISSPELLED_QUERIES = [
    "drama",
    "DRAMMA",
    "drma",
    "darma",
    "rama",
    "xxcomedy",
    "omed",
    "romnace",
    "dräma",
]
MISSPELLED_QUERIES += [
    "🎬rama",
    "tv",
    "t",
    "wa",
    "wir",
    "sci-fi",
    " drama",
    "science fiction",
    "",
]
WEIGHTED_ROUTES = ["rate"] * 6 + ["newtag", "register", "pref"] * 2
WEIGHTED_ROUTES += (
    "search genres info tag mytag login myrate find_user find_rating".split()
)
WEIGHTED_ROUTES += "remove_movie remove_rating remove_tag remove_user".split()


def generate_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all input tables, with about a third of rows skewed to the first user and movie."""
    generator = _RowGenerator(seed)
    return {
        name: pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in getattr(generator, name)()],
            pa.schema(columns),
        )
        for name, columns in COLUMN_TYPES.items()
    }


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to a single Parquet file and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _RowGenerator(random.Random):
    """Random row generator with one method per table, named after that table."""

    def movies(self):
        rows = [(mid, *self._movie_texts()) for mid in MIDS if mid not in (2, 3)]
        return rows + rows[:5]

    def ratings(self):
        for _ in range(260):
            score = self._mostly(self.choice(STAR_RATINGS), INVALID_NUMBERS)
            yield self._hot(UIDS[:-6]), self._hot(MIDS), score, self.choice(TIMESTAMPS)
        yield from ((uid, self.choice(MIDS), 4.0, 0) for uid in UIDS[-4:])
        yield from [(2, 1, 3.5, 0)] * 30

    def movie_tags(self):
        for _ in range(150):
            yield self._hot(UIDS), self._hot(MIDS), self.choice(
                [*TAGS, None]
            ), self.choice(TIMESTAMPS)

    def accounts(self):
        for username, uid in zip(USERNAMES, UIDS * 2):
            genres = self._mostly(
                self.choices(GENRE_PREFERENCES, k=self.randint(1, 4)), [None, []]
            )
            yield username, uid, self.choice([True, False]), self.choice([1, 2]), genres

    def import_lines(self):
        yield "ratings.csv", "\ufeff1^2^3^4"
        yield "ratings.csv", f"1^1^4^{2**62}"
        yield "notes.txt", "1^2^3^4"
        for _ in range(150):
            texts = (
                f" {text or ''}\t".replace("\n", "") for text in self._movie_texts()
            )
            fields = [
                str(self._mostly(self._hot(MIDS), EDGE_CASE_INTEGERS)),
                *texts,
                "extra",
            ]
            line_ending = self.choice(["", "\r"])
            yield "movies.csv", "^".join(
                fields[: self._mostly(10, [0, 9, 11])]
            ) + line_ending
            yield "ratings.csv", self._line(
                "^", STAR_RATINGS, EDGE_CASE_DECIMALS
            ) + line_ending
            yield "tags.csv", self._line(",", TAGS, ["\t"]) + line_ending

    def service_log(self):
        marker = "MOVIE_RATING_PREFIX:"
        for seq in self._arrivals(80):
            prefix = self._mostly(marker, [marker * 2, marker.lower(), marker[:-1], ""])
            yield seq, f"INFO {prefix} {self._line('|', STAR_RATINGS, EDGE_CASE_DECIMALS)}\r"

    def rating_topic(self):
        for seq in self._arrivals(400):
            payload = self._line("|", STAR_RATINGS, EDGE_CASE_DECIMALS)
            yield seq, self._mostly(payload, [None, payload + "\r"])

    def service_calls(self):
        for seq in self._arrivals(900):
            route = self.choice(WEIGHTED_ROUTES)
            called_ms = self._mostly(1_709_251_190_000 + 400 * self.randrange(30), [-1])
            username = self._mostly(self._hot(USERNAMES), [None, "nobody"])
            if route == "register" or (route == "pref" and self.random() < 0.5):
                username = self.choice(SIGNUP_USERNAMES)
            uid, mid = (
                self._mostly(self._hot(ids), [None, 999]) for ids in (UIDS, MIDS)
            )
            score = self._mostly(self.choice(REQUEST_SCORES), INVALID_NUMBERS)
            arg_choices = {
                "pref": GENRE_CHOICE_ARGS,
                "genres": MISSPELLED_QUERIES,
                "search": [self._prose(4)],
            }.get(route, TAGS)
            arg = self._mostly(self.choice(arg_choices), [None])
            yield seq, called_ms, route, username, uid, mid, score, arg

    def movie_vectors(self):
        return self._vectors(MIDS[10:] + MIDS[:5])

    def user_vectors(self):
        return self._vectors(UIDS[5:] + UIDS[:2])

    def movie_neighbours(self):
        return [(mid, self._recs([3, 20, 90])) for mid in MIDS]

    def user_lists(self):
        return [(uid, self._recs([2, 60]), self._recs([1, 9])) for uid in UIDS[::2]]

    def _hot(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def _mostly(self, value, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else value

    def _arrivals(self, count):
        return self.sample(range(5000), count)

    def _prose(self, max_words):
        words = self.choices(WORDS, k=self.randint(1, max_words))
        return self._mostly(" ".join(words), [None, "", "?!"])

    def _movie_texts(self):
        leading_fields = (
            self._prose(2),
            self._prose(12),
            "90 minutes",
            self.choice(ISSUE_DATES),
            "1998",
            None,
        )
        return *leading_fields, self._hot(GENRE_TEXTS), self._prose(4), self._prose(1)

    def _line(self, separator, values, edge_cases):
        uid, mid = (
            self._mostly(self._hot(ids), EDGE_CASE_INTEGERS) for ids in (UIDS, MIDS)
        )
        ts = self._mostly(
            1_709_251_190 + self.randrange(20), [*EDGE_CASE_INTEGERS, -1, 2**62]
        )
        fields = [uid, mid, self._mostly(self.choice(values), edge_cases), ts, "extra"]
        return separator.join(map(str, fields[: self._mostly(4, [0, 1, 3, 5])]))

    def _recs(self, lengths):
        def generate_rec():
            score = self._mostly(self.choice(SIMILARITIES), INVALID_NUMBERS)
            return self._mostly((self._mostly(self._hot(MIDS), [None]), score), [None])

        return self._mostly(
            [generate_rec() for _ in range(self.choice(lengths))], [None, []]
        )

    def _vectors(self, ids):
        centroids = [[self.gauss(0.2, 1) for _ in range(32)] for _ in range(2)]
        noisy_vectors = (
            [round(x + self.gauss(0, 0.6), 3) for x in self.choice(centroids)]
            for _ in ids
        )
        return zip(
            ids,
            [
                *EDGE_CASE_VECTORS,
                *(self._hot([centroids[0], *[vector] * 9]) for vector in noisy_vectors),
            ],
        )
