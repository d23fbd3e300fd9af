"""Generators for a small, skewed edge-case dataset with a third of its rows on hot keys.

All text is synthetic, and much of it is deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_REVIEW_COLUMNS = {
    "customer_id": pa.int64(),
    "review_id": pa.string(),
    "product_id": pa.string(),
    "star_rating": pa.int32(),
    "review_body": pa.string(),
}
_LINE_COLUMNS = {
    "file_name": pa.string(),
    "line_no": pa.int64(),
    "line_text": pa.string(),
}
_VECTOR_TYPE = pa.list_(pa.float32())
_TIMESTAMP_TYPE = pa.timestamp("us")

TABLE_SCHEMAS = {
    "reviews": _REVIEW_COLUMNS | {"review_date": pa.date32()},
    "review_lines": _LINE_COLUMNS,
    "curated_lines": _LINE_COLUMNS,
    "review_feed": {"change_id": pa.int64(), "change_type": pa.string()}
    | _REVIEW_COLUMNS
    | {"changed_at": _TIMESTAMP_TYPE, "received_at": _TIMESTAMP_TYPE},
    "sentence_vectors": {
        "sentence_key": pa.string(),
        "product_id": pa.string(),
        "star_rating": pa.int32(),
        "vector": _VECTOR_TYPE,
    },
    "product_requests": {
        "request_id": pa.int64(),
        "product_id": pa.string(),
        "requested_at": _TIMESTAMP_TYPE,
    },
    "encoder_words": {"word": pa.string(), "vector": _VECTOR_TYPE},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": _VECTOR_TYPE,
        "label": pa.int32(),
    },
}

WORDS = [
    "great",
    "album",
    "dull",
    "mix",
    "love",
    "it",
    "the",
    "voice",
    "café",
    "35",
    "up",
    "down",
]

EDGE_CASE_BODIES = [
    None,
    "",
    " \t ",
    "None",
    "\\N",
    "???",
    "Dull! ???",
    "Zzz qqq. Xxx yyy.",
    "Up down. Up down up.",
    "Good.Bad",
    "One only. ",
    'He said "wow." Then (left.) \'Yes!\'] "open',
    "Dr. Vel feat. MRS. Ko, etc.) first. (dr. X e.g. 3.5 it",
    "　Great album.\x1fLove\x85it!\r\n\r\nThe\tmix?\x0b\x0c",
    "İT ΟΔΟΣ ΣΑΣ. Café café ​lo-fi_2 ½ 🎵. Straße \U0001d4d0!",
    "back\\slash \\t \\134 \\\\n. Ends with one\\",
    "﻿Great\x00album. ￿. \U0001f3b5.",
    "Love it. " * 150,
    "great album " * 400 + ". It!",
]


def write_tables(data_dir, rows_by_table):
    """Write every table as Parquet, empty if no rows are given, and return the directory path."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def write_table(path, name, rows):
    """Write row tuples to a single Parquet file using the named table's schema."""
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])), path)


def generate_tables(seed=0):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    normal = np.random.default_rng(seed).standard_normal
    dates = [None, date(2021, 12, 31), date(2022, 1, 1), date(2023, 6, 1)]
    word_vectors = {word: normal(32).tolist() for word in WORDS}
    word_vectors["down"] = [-value for value in word_vectors["up"]]
    requested_ids = [
        "HOT",
        "HOT",
        "P1",
        "P2",
        "p3",
        " P4",
        "0123",
        "123",
        "TWINS",
        "MUTE",
        "",
        None,
    ]
    return {
        "reviews": [(*review, rng.choice(dates)) for review in _generate_reviews(rng)],
        "review_lines": _generate_raw_lines(rng),
        "curated_lines": _generate_curated_lines(rng),
        "review_feed": _generate_change_feed(rng),
        "sentence_vectors": _generate_sentence_vectors(rng, normal),
        "product_requests": [
            (n, p, datetime(2024, 1, 1)) for n, p in enumerate(requested_ids)
        ],
        "encoder_words": list(word_vectors.items()),
        "embeddings": [
            (n, vector, rng.choice([None, 0, 0, 0, 1, 2, 100 + n]))
            for n, vector in enumerate(_generate_vectors(rng, normal, 64, 70))
        ],
    }


def _generate_review(rng):
    lengths = (rng.randint(1, 4) for _ in range(rng.randint(1, 4)))
    sentences = (" ".join(rng.choices(WORDS, k=length)) for length in lengths)
    body = (
        rng.choice(EDGE_CASE_BODIES[:-2])
        if rng.random() < 0.2
        else ". ".join(sentences) + "!"
    )
    return (
        rng.choice([7, 7, 7, None, 9, 10, -1, *rng.choices(range(100, 160), k=4)]),
        rng.choice([None, "", "R,1", *(f"R{rng.randrange(150)}" for _ in range(20))]),
        _generate_product_id(rng),
        rng.choice([None, -1, 0, 1, 2, 3, 4, 5, 5, 5, 10]),
        body,
    )


def _generate_product_id(rng):
    regular_ids = [f"P{rng.randrange(30)}" for _ in range(6)]
    return rng.choice(
        [*["HOT"] * 6, *regular_ids, None, "", "hot", "HOT ", "0123", "￿", "🎵"]
    )


def _generate_reviews(rng):
    reviews = [_generate_review(rng) for _ in range(150)]
    reviews += [
        (7, f"ODD{n}", "HOT", 1 + n % 2 * 4, body)
        for n, body in enumerate(EDGE_CASE_BODIES)
    ]
    reviews += [(7, "COPY", "HOT", 5, "Great album. Love it.")] * 60
    reviews += [(7, f"M{n}", "MUTE", 5, "Zzz. Qqq.") for n in range(4)]
    reviews += [(500, None, "NO-IDS", 1, "Dull mix. The voice.")] * 2
    reviews += [(501, "LONE", "LONE", 1, "Dull.")]
    rng.shuffle(reviews)
    return reviews


def _format_field(value, null_value):
    return (
        null_value if value is None else str(value).replace("\r", "").replace("\n", " ")
    )


def _maybe_corrupt_line(rng, fields):
    edge_case_numbers = [
        "five",
        "4.5",
        " 4 ",
        "+2",
        "-0",
        "007",
        "None",
        "9" * 11,
        "9" * 25,
        "٤",
        "4\x85",
    ]
    if rng.random() < 0.15:
        fields[rng.randrange(len(fields))] = rng.choice(edge_case_numbers)
    line = "\t".join(fields)
    return rng.choice(
        [*[line] * 25, "", " \t ", line[: len(line) // 2], line + "\textra"]
    )


def _generate_raw_lines(rng):
    columns = list(_REVIEW_COLUMNS)
    headers = {
        "a.tsv": columns,
        "b c+%20é.tsv": ["market", *reversed(columns), "review_id"],
        "no_rating.tsv": [
            "customer_id",
            "review_id",
            "product_id",
            "Star_Rating",
            "review_body",
        ],
        "headless.tsv": columns,
    }
    files = {name: ["\t".join(header)] for name, header in headers.items()}
    for review in _generate_reviews(rng):
        name = rng.choices(list(headers), [8, 8, 1, 1])[0]
        values = dict(zip(columns, review))
        files[name].append(
            _maybe_corrupt_line(
                rng, [_format_field(values.get(n, "x"), "") for n in headers[name]]
            )
        )
    files["a.tsv"].insert(5, files["a.tsv"][0])
    files["only_header.tsv"] = ["\t".join(columns)]
    lines = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]
    return [line for line in lines if line[:2] != ("headless.tsv", 1)]


def _generate_curated_lines(rng):
    lines = [
        _maybe_corrupt_line(rng, [_format_field(value, "None") for value in review])
        for review in _generate_reviews(rng)
    ]
    return [("blank.tsv", 1, "")] + [
        (f"{n % 2}.tsv", n // 2 + 1, t) for n, t in enumerate(lines)
    ]


def _generate_change_feed(rng):
    start, changes = datetime(2024, 1, 1), []
    for change_id in rng.sample(range(1000), 120):
        change_type = rng.choice(["add", "add", "add", "edit", "edit", "remove", "ADD"])
        review = _generate_review(rng)
        review_id = rng.choice(
            [review[1], review[1], "COPY", f"NEW{rng.randrange(20)}"]
        )
        values = (None,) * 5 if change_type == "remove" else review
        changed_at = start + timedelta(hours=12 * rng.randrange(6))
        received_at = changed_at + timedelta(
            hours=rng.choice([-1, 0, 24]), microseconds=rng.randrange(2)
        )
        changed_at = rng.choice([*[changed_at] * 9, None])
        changes.append(
            (
                change_id,
                change_type,
                values[0],
                review_id,
                *values[2:],
                changed_at,
                received_at,
            )
        )
    changes.append((1000, "remove", None, "LONE", None, None, None, start, start))
    changes.append((1001, "add", 500, "LIFT1", "NO-IDS", 5, "It.", start, start))
    changes += [
        (1002, "add", 7, "LIFT2", "NO-IDS", 5, "Love it. Up.", start, start)
    ] * 60
    changes += rng.sample(changes, 10)
    rng.shuffle(changes)
    return changes


def _generate_vectors(rng, normal, dimensions, count):
    centroids = normal((5, dimensions))
    valid = [
        rng.choice(centroids) + rng.choice([0.3, 1]) * normal(dimensions)
        for _ in range(count)
    ]
    valid = [(vector / np.linalg.norm(vector)).round(2).tolist() for vector in valid]
    tail = valid[0][1:]
    invalid = [
        None,
        [],
        tail,
        valid[0] + [1.0],
        [0.0] * dimensions,
        [-0.0] * dimensions,
    ]
    invalid += [[bad_value, *tail] for bad_value in (None, np.nan, np.inf, -np.inf)]
    rescaled = [
        [x * factor for x in valid[1]] for factor in (1, 1, 4, 2.0**60, 2.0**-60, -1)
    ]
    return valid + invalid + rescaled


def _generate_sentence_vectors(rng, normal):
    vectors = _generate_vectors(rng, normal, 512, 150)
    keys = [
        "",
        ",1",
        "R1",
        "R1,",
        "R1,None",
        "R,1,1",
        "R2,0",
        "R2,01",
        "R2,1234567890",
        "R2,1\n",
    ]
    keys += [f"R{n // 3},{n % 3 + 1}" for n in range(len(vectors) - len(keys))]
    rows = []
    for n, (key, vector) in enumerate(zip(keys, vectors)):
        if n % 3 == 1 or not rows:
            product_id = "HOT" if n >= 145 else _generate_product_id(rng)
            rating = rng.choice([None, 0, 1, 1, 3, 5, 5, 5, 5, 10])
        rows.append((key, product_id, rating, vector))
    rows += [(f"TWIN,{n}", "TWINS", 1 + n % 8 * 4, vectors[2]) for n in range(40)]
    rows += [("MUTE,1", "MUTE", 5, None), ("MUTE,2", "MUTE", 5, [])]
    rows += [("LONE,1", "LONE", 2, vectors[3])]
    rows += [
        ("UP,1", "CANCELS", 5, vectors[4]),
        ("DOWN,1", "CANCELS", 5, [-x for x in vectors[4]]),
    ]
    rows += [("COPY,1", "HOT", 5, vectors[5])] * 100 + rng.sample(rows, 10)
    rng.shuffle(rows)
    return rows
