"""A six-film catalogue covering the edge cases of nesting, paging and change propagation.

Every row is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from reelsync.sources.catalog import SCHEMAS

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


CREATED = ts(2021, 6, 1)

FILMS = [
    ("f1", "Star Road", "A road to the stars", 8.5, "movie", CREATED, ts(2021, 6, 16, 10, 0, 0, 1)),
    ("f2", "Звёздный путь", None, 7.0, "movie", CREATED, ts(2021, 6, 17)),
    ("f3", "Quiet Room", "Nobody is here", 6.1, "movie", CREATED, ts(2021, 6, 17)),
    ("f4", "Unrated", "Awaiting a score", None, "movie", CREATED, ts(2021, 6, 18)),
    ("f5", "Archive", "An old entry", 5.0, "movie", CREATED, ts(2021, 6, 15)),
    ("f6", "Last Star", "Broken links", 9.0, "movie", CREATED, ts(2021, 6, 19)),
]
PEOPLE = [
    ("p1", "Zoe Park", CREATED, ts(2021, 6, 16)),
    ("p2", "Alex Kim", CREATED, ts(2021, 6, 20)),
    ("p3", "Alex Kim", CREATED, ts(2021, 6, 16)),
    ("p4", "Sam Reed", CREATED, ts(2021, 6, 16)),
    ("p5", "Lee Moss", CREATED, ts(2021, 6, 21)),
]
GENRES = [
    ("g1", "Sci-Fi", None, CREATED, ts(2021, 6, 16)),
    ("g2", "Drama", None, CREATED, ts(2021, 6, 22)),
]
CREDITS = [
    ("f1", "p1", "actor"), ("f1", "p1", "actor"), ("f1", "p2", "actor"), ("f1", "p3", "actor"),
    ("f1", "p2", "writer"), ("f1", "p4", "director"), ("f2", "p2", "director"), ("f2", "p4", "producer"),
    ("f4", "p1", "actor"), ("f5", "p2", "actor"), ("f6", "p9", "actor"),
]
GENRE_LINKS = [("f1", "g1"), ("f1", "g2"), ("f2", "g1"), ("f4", "g2"), ("f5", "g1"), ("f6", "g1"), ("f6", "g9")]

EXPECTED = {
    "f1": {"genre": ["Drama", "Sci-Fi"], "director": ["Sam Reed"],
           "actors_names": ["Zoe Park", "Alex Kim", "Alex Kim"], "actor_ids": ["p1", "p2", "p3"],
           "writers_names": ["Alex Kim"], "writer_ids": ["p2"]},
    "f2": {"genre": ["Sci-Fi"], "director": ["Alex Kim"], "actors_names": [], "actor_ids": [],
           "writers_names": [], "writer_ids": []},
    "f3": {"genre": [None], "director": [], "actors_names": [], "actor_ids": [],
           "writers_names": [], "writer_ids": []},
    "f6": {"genre": ["Sci-Fi", None], "director": [], "actors_names": [], "actor_ids": [],
           "writers_names": [], "writer_ids": []},
}


def write_catalogue(spark, films=FILMS, people=PEOPLE, genres=GENRES, credits=CREDITS,
                    genre_links=GENRE_LINKS, checkpoints=()) -> str:
    folder = tempfile.mkdtemp(prefix="catalogue-")
    tables = {
        "filmwork": films,
        "person": people,
        "genre": genres,
        "person_filmwork": [(f"c{i}", f, p, r, CREATED) for i, (f, p, r) in enumerate(credits)],
        "genre_film_work": [(f"l{i}", f, g, CREATED) for i, (f, g) in enumerate(genre_links)],
        "sync_checkpoints": list(checkpoints),
    }
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
