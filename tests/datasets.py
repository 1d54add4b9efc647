"""Small input tables covering edge cases. All texts, names and paths are synthetic."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candor.sources.tables import SCHEMAS

at = datetime.fromisoformat

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def require_env_folder(env_var: str) -> Path:
    """Return the directory named by an environment variable, or skip the test if it is not set."""
    return Path(os.environ.get(env_var) or pytest.skip(f"{env_var} is not set"))


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`, padding short tuples with nulls."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


TEXTS = [
    "The rooms weren't clean, and I ran!",
    None,
    'Paid $35 for a "so-called" suite... AMAZING, amazing!!',
    "",
    "Nice lobby,but slow desk.We left at 7:45pm",
    "the AND of À",
    "?! ... -- \\ a${env:HOME}z",
    "Café crème\u00a0and Décor; it's fine, it’s FINE, t.h.e end",
    "bookings booking book\tRooms\x0bdirty\x0cnoisy\r\nquiet\rroom\n\n",
    "客房 завтрак №5 ½ 👍 \u212a _x_ __ 𝒜𝒷c👍d",
    " luxury " * 3000,
    "hotel hotel hotel",
    "was being gone blank check-ins",
    "dirty room, noisy room",
    "Room noisy; ROOM dirty",
    "amazing luxury husband wonderful perfect superb experience",
    "husband wonderful",
]

_FAKE = "positive_polarity/deceptive_from_GigFarm"
_REAL = "negative_polarity/truthful_from_Web"
_EARLY = at("2024-04-30 23:59:59.999999")
_LATE = at("2024-05-01")

CORPUS_FILES = [
    (f"{_FAKE}/fold1/d_alder_1.txt", '\ufeff"All quoted", with, commas \n', _EARLY),
    (f"{_FAKE}/fold2/d_alder_1.txt", "same name, other fold\n", _LATE),
    (
        f"{_FAKE}/fold1/d_alder_007.txt",
        "one\r\ntwo\rtwo\n\n \t\n three\u00a0\n\u00a0\n\x0c",
        _EARLY,
    ),
    (f"{_FAKE}/fold1/t_alder_2.txt", "wrong letter\u2028same line\u0085still", _EARLY),
    (f"{_FAKE}/fold1/d_nowhere_3.txt", "unlisted hotel\n", _LATE),
    (f"{_FAKE}/fold1/d_alder_4.txt", " \t\r\n", _EARLY),
    (f"{_FAKE}/fold1/d_alder_5.txt", None, _EARLY),
    (f"{_FAKE}/fold1/d_alder_6.txt", "", _EARLY),
    (f"{_FAKE}/fold1/d_alder_1234567890123456789012.txt", "huge counter", _EARLY),
    (f"{_FAKE}/fold1/d_alder_8 - Copy.txt", "spaces in the name", _EARLY),
    (f"{_FAKE}/fold1/_d_alder_9.txt", "underscore first", _EARLY),
    (f"{_FAKE}/fold1/.d_alder_9.txt", "hidden", _EARLY),
    (f"{_FAKE}/fold1/a:b*[c]%20#é.txt", "not a portable name", _EARLY),
    (f"{_FAKE}/fold1/d_alder_10.txt\n", "newline after the name", _EARLY),
    (f"{_FAKE}/fold1/d_alder_11.TXT", "upper-case suffix", _EARLY),
    (f"{_FAKE}/fold1/d_alder_12.txt.gz", "not really compressed", _EARLY),
    (f"{_FAKE}/fold1/old/d_alder_13.txt", "too deep", _EARLY),
    (f"{_FAKE}/d_alder_14.txt", "too shallow", _EARLY),
    (f"{_REAL}/fold3/t_birch_1.txt", "dirty room\n", _EARLY),
    (f"{_REAL}/fold6/t_birch_1.txt", "dirty room\n", _EARLY),
    (f"{_REAL}/fold_extra/t_birch_2.txt", "noisy \\N room", _LATE),
    (f"{_REAL}/fold01/t_birch_3.txt", "客房 👍\n", at("1999-01-01")),
    (f"{_REAL}/fold1234567890/t_birch_4.txt", "ten digits", _EARLY),
    (
        "negative_polarity/truthful_from_WEB/fold3/t_birch_1.txt",
        "same source in capitals",
        _EARLY,
    ),
    (
        "positive_polarity/truthful_from_NaN/fold5/t_cedar_1.txt",
        "a source that looks like a number",
        _LATE,
    ),
    (
        "positive_polarity/truthful_from_Null/fold5/t_cedar_1.txt",
        "a source that looks like none",
        _LATE,
    ),
    ("positive_polarity/truthful_from_Blank/fold5/t_cedar_2.txt", "\n", _EARLY),
    ("README.md", "notes", _EARLY),
    ("d_alder_15.txt", "at the root", _EARLY),
    ("_metadata.txt", "a name that Spark treats specially", _EARLY),
    ("../escape.txt", "outside the tree", _EARLY),
    ("deep/" * 3000 + "d_alder_16.txt", "too long", _EARLY),
    ("", "no path", _EARLY),
]

# The cycle lengths are coprime, so the rows cover many combinations of values.
REVIEWS = [
    (2**40 - 7 * index, *values)
    for index, *values in zip(
        range(120),
        cycle(TEXTS),
        cycle(
            [
                "positive",
                "negative",
                "positive",
                "negative",
                None,
                "neutral",
                "negative",
            ]
        ),
        cycle(
            ["web", "gigfarm", "", None, "WEB", "web", "ｗeb", "\U0001d430eb", "web"]
        ),
        cycle(
            [
                "fake",
                "real",
                "real",
                "fake",
                None,
                "Fake",
                "real",
                "real ",
                "fake",
                "real",
                "unsure",
            ]
        ),
        cycle(["alder", "birch", "alder", None, "Alder", "alder", "nowhere", ""]),
        cycle([1, 2, 3, 4, 5, None, 1, 2, 0, 3, 4, 5, 6]),
    )
] + [
    (-1, "only in the held-out fold", "positive", "web", "spam", "elm", 5),
    (0, "balanced", "positive", "web", "real", "cedar", 2),
    (1, "balanced", "positive", "gigfarm", "fake", "cedar", 2),
    (2, "balanced", "negative", "web", "real", "cedar", 2),
    (3, "balanced", "negative", "gigfarm", "fake", "cedar", 2),
    (4, None, None, None, None, "fir", None),
    (5,),
]

REVIEW_CHANGES = [
    (10, 0, "delete", at("2024-03-05")),
    (
        11,
        1,
        "upsert",
        at("2024-01-31 23:59:59.999999"),
        "rewritten rooms",
        "negative",
        "web",
        "real",
        "birch",
        1,
    ),
    (
        12,
        2,
        "upsert",
        at("2024-03-01"),
        "balanced",
        "negative",
        "web",
        "real",
        "cedar",
        2,
    ),
    (
        13,
        900,
        "upsert",
        at("2024-01-10"),
        "brand new",
        "positive",
        "web",
        "fake",
        "alder",
        3,
    ),
    (14, 901, "delete", at("2024-01-11")),
    (15, 3, "touch", at("2024-02-01"), "ignored"),
    (17, 4, "upsert", at("2024-06-02"), "the greater id wins"),
    (
        13,
        900,
        "upsert",
        at("2024-01-10"),
        "brand new",
        "positive",
        "web",
        "fake",
        "alder",
        3,
    ),
    (18, 900, "delete", at("2024-03-10")),
    (19, 3, "Upsert", at("2024-04-01"), "ignored too"),
    (20, 5, "upsert", at("2024-03-02")),
    (21, 2**40, "upsert", at("2024-03-02")),
    (
        22,
        0,
        "upsert",
        at("2024-01-05"),
        "older than the delete",
        "positive",
        "web",
        "fake",
        "cedar",
        2,
    ),
    (16, 4, "delete", at("2024-06-02")),
    (23, 900, "upsert", at("2024-06-10"), "back again", None, None, "real", None, None),
    (24, 902, "upsert", at("2024-06-01"), "short-lived"),
    (25, 902, "delete", at("2024-06-03")),
    (15, 3, "touch", at("2024-02-01"), "ignored"),
]

_POSTS = list(
    zip(
        range(60, 0, -1),
        cycle(TEXTS),
        cycle(["positive", "negative", None, "Positive"]),
        cycle(["app", None, "web"]),
        cycle(["alder", "alder", None, "birch", "alder", "nowhere", "alder"]),
        cycle(
            [
                at("2024-01-31 23:30"),
                None,
                at("2024-02-01"),
                at("2023-12-25 12:00"),
                at("2024-01-31 00:10"),
            ]
        ),
        cycle(
            [
                at("2024-04-30 23:59:59"),
                at("2024-02-01"),
                at("2024-05-01"),
                at("2024-02-01 00:00:00.000001"),
            ]
        ),
    )
)
_MISDATED_POSTS = [
    (61, "luxury", None, None, "alder", at("9999-12-31 23:59:59"), at("0001-01-01")),
    (62, "dirty", None, None, "alder", at("0001-01-01"), at("9999-12-31 23:59:59")),
]
REVIEW_FEED = _POSTS + [_POSTS[2]] * 30 + _POSTS[::9] + _MISDATED_POSTS

FEED_LABELS = [
    (1, "fake", at("2020-01-01")),
    (58, "fake", at("2024-03-01")),
    (57, "real", at("2024-03-01")),
    (56, "real", at("2024-03-09")),
    *(
        (post_id, label, at("2024-03-02"))
        for post_id, label in zip(range(10, 45), cycle(["fake", "real", "real"]))
    ),
    (57, "fake", at("2024-03-01")),
    (58, "real", at("2024-03-02")),
    (58, "real", at("2024-03-02")),
    (56, "fake", at("2024-03-08")),
    (56, "unsure", at("2024-04-01")),
    (45, "Fake", at("2024-04-01")),
    (50, None, at("2024-04-01")),
    (999, "fake", at("2024-04-01")),
    (61, "real", at("0001-01-01")),
]

STOP_WORDS = [
    "the",
    "The",
    "AND",
    "of",
    "à",
    "I",
    "it's",
    "weren't",
    "a",
    "was",
    "--",
    "",
    "\\",
    "a${env:HOME}z",
]

EDGE_CASE_TABLES = {
    "corpus_files": CORPUS_FILES,
    "reviews": REVIEWS,
    "review_changes": REVIEW_CHANGES,
    "review_feed": REVIEW_FEED,
    "feed_labels": FEED_LABELS,
    "hotels": [
        ("alder", "Alder Inn"),
        ("birch", None),
        ("cedar", "Alder Inn"),
        ("unvisited", "Far Inn"),
        ("", "?"),
    ],
    "stop_words": [(word,) for word in STOP_WORDS],
    "lemmas": [
        ("rooms", "room"),
        ("Rooms", "chamber"),
        ("room", "room"),
        ("ran", "run"),
        ("bookings", "booking"),
        ("booking", "book"),
        ("being", "was"),
        ("checkins", "Check In"),
        ("blank", ""),
    ],
    "saved_models": [
        (30, "current", at("2023-01-01"), 0.0),
        (10, None, at("2023-06-01"), 0.4),
        (20, "previous", at("2023-03-01"), -0.2),
    ],
    "model_terms": [
        (30, "amazing", 2.0, 3.0),
        (30, "luxury", 1.5, 60.0),
        (30, "husband", 1.0, 2.0),
        (30, "wonderful", 1.0, 2.0),
        (30, "perfect", 1.0, 2.0),
        (30, "superb", 1.0, 2.0),
        (30, "experience", 1.0, 0.0),
        (30, "hotel", 0.0, 5.0),
        (30, "room", 0.5, -0.5),
        (30, "dirty", 2.5, -2.0),
        (30, "Check In", -1.0, -1.0),
        (20, "dirty", 1.0, 1.0),
        (20, "amazing", 1.0, -1.0),
        (20, "husband", 1.0, 1.0),
        (99, "room", 1.0, 9.0),
    ],
    "documents": list(
        zip(
            range(40),
            cycle([*TEXTS, "Über-Größe ÉTÉ été l'été"]),
            cycle(["de", None, "fr", "DE"]),
        )
    ),
}
