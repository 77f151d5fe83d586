"""Small test datasets. All content, including the malformed lines, is synthetic."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lexivote.sources.tables import SCHEMAS

Tables = dict[str, list[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TOPIC_WORDS = {
    "Sport": "ball goal team soccer basketball score league match",
    "Places": "city capital river harbour australia vancouver bridge",
    "Music": "song band album drum chorus stage",
    "Plants,_wild": "leaf root seed moss fern",
}
_FILLER_WORDS = "the of is what year last and".split()


def make_page_line(doc_id: object, body: str) -> str:
    """Build a well-formed dump line."""
    return f'<doc id="{doc_id}" url="u" title="t">{body}</doc>'


def at(hours: float) -> datetime.datetime:
    """Return the UTC timestamp ``hours`` after the start of the test feeds."""
    return datetime.datetime(2025, 3, 8, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file with the schema of ``table_name``."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write every table to ``data_dir``; those missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_lines(path: Path, lines: list[str]) -> str:
    """Write lines to a UTF-8 text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def make_page_line_rows(lines: list[str]) -> list[tuple]:
    """Build ``page_lines`` rows, assigned round-robin to three source files."""
    return [
        (line_no, f"part_{line_no % 3}.txt", line) for line_no, line in enumerate(lines)
    ]


EXAMPLE_LINES = [
    make_page_line(1, "Ball ball goal the"),
    make_page_line(2, "Goal, team! The team."),
    make_page_line(3, "The capital city; city 2020 city"),
    make_page_line(4, "the city team"),
    make_page_line(5, "1234 !!!"),
    make_page_line(6, "zebra"),
    "stray line",
]
EXAMPLE_LINKS = [
    ("1", "Sports"),
    ("1", "Games"),
    ("2", "Sports"),
    ("3", "Places"),
    ("5", "Numbers"),
    ("6", "Animals"),
    ("9", "Orphan"),
]
EXAMPLE_TEXTS = ["ball goal", "Capital city?", "zebra 42", "team team ball"]

EDGE_CASE_LINES = [
    "",
    "   ",
    "stray line",
    "video url=x",
    '<doc id="cut" url="u',
    "<doc id='quoted' url='u'>ball</doc>",
    '<DOC ID="upper" URL="u">ball</DOC>',
    '" url= comes first id="x">ball</doc>',
    '<doc id=" url="u">the quote is shared</doc>',
    'body first">ball id="late" url=goal</doc>',
    '<doc id="unclosed" url="u">city capital riverbank',
    '<doc id="short" url="u">abc',
    '<doc id="emoji" url="u">moss fern🌍🌍🌍🌍🌍',
    '  <doc id="padded" url="u" title="a "> b">song band</doc>  ',
    make_page_line("", "ball without an id"),
    make_page_line("07", "goal goal"),
    make_page_line(" 7", "drum"),
    make_page_line("digits", "1234 !!!"),
    make_page_line("empty", ""),
    make_page_line(
        "marks", "Don't stop-2day|café \u212aelvin İzmir\u2028ball\u00a0goal\ttab"
    ),
    make_page_line("\uffff", "seed root"),
    make_page_line("\U0001f30d", "seed root"),
    make_page_line("lonely", "xylophone"),
    make_page_line(3, "a second text under a used id"),
]

EDGE_CASE_LINK_LINES = [
    "",
    ",",
    '"1"',
    '"1",',
    '"1",""',
    '"","Sport"',
    '"2","A,_""B"""',
    '"2",""""',
    '"3","Sport","hidden"',
    '"3","Sport",hid"den',
    '"4","unclosed',
    '"4";"Sport"',
    '"5","Sport" ',
    "5, Sport",
    '6,Sp"ort',
    '"6","back\\slash\\"',
    '"7","line\u2028break\u0085"',
    f'"8","{'long""' * 5_000}"',
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "1234",
    "日本語",
    "unheard of",
    "zzz qqq",
    "the",
    "xylophone",
    "seed root",
    "Ball goal",
    "GOAL\nball",
    "team team ball unheard",
    "What is the capital city of Australia?",
    "copied chorus",
]


def make_edge_case_tables() -> Tables:
    """Build a four-topic dataset with malformed rows, duplicates and hot page and category keys."""
    rng = random.Random(7)
    topics = list(_TOPIC_WORDS)

    def random_text(topic: str) -> str:
        topic_words = _TOPIC_WORDS[topic].split()
        noise_words = _TOPIC_WORDS[rng.choice(topics)].split()
        return " ".join(
            rng.choices(
                topic_words * 2 + _FILLER_WORDS + noise_words, k=rng.randint(1, 25)
            )
        )

    lines = [make_page_line(i, random_text(topics[i % 4])) for i in range(44)]
    lines += [make_page_line(1, random_text("Places")) for _ in range(20)] + lines[:2]
    lines += [
        make_page_line(f"copy{i}", "copied chorus of the band") for i in range(25)
    ]
    lines += EDGE_CASE_LINES

    links = [(str(i), topics[i % 4]) for i in range(36)]
    links += [(str(i), "Upkeep") for i in range(0, 36, 2)]
    links += [(f"copy{i}", "Upkeep") for i in range(3, 25)]
    links += [("2", f"Tag_{i}") for i in range(30)]
    links += [("6", f"Tag_{i}") for i in range(3)]
    links += [
        (str(doc_id), f"Chain_{n}")
        for n in range(9)
        for doc_id in range(n + 20, n + 23)
    ]
    links += [("0", "Sport")] * 3 + [
        ("4", "sport"),
        ("4", "Sport "),
        ("07", "Zero"),
        (" 7", "Pad"),
    ]
    links += [
        ("\uffff", "\uffff"),
        ("\U0001f30d", "\U0001f30d"),
        ("\uffff", "\U0001f30d"),
    ]
    links += [
        ("missing", "Sport"),
        ("digits", "Numbers"),
        ("new1", "Music"),
        ("", "Sport"),
    ]
    links += [(None, "Sport"), ("1", None), ("1", ""), (None, None)]

    texts = EDGE_CASE_TEXTS + [random_text(rng.choice(topics)) for _ in range(10)]
    requests = []
    for i in range(60):
        hour = rng.uniform(0, 80)
        query_text = "Ball goal" if i % 3 == 0 else rng.choice(texts)
        requests.append(
            (i, at(hour), at(hour + rng.choice([-0.1, 0, 5, 60])), query_text)
        )
    requests += [(60, None, at(3), "ball"), (61, at(12), at(36), "on the boundary")]
    requests += [(62, at(12), at(36.001), "just too late"), (63, at(24), at(24), None)]

    doc_ids = [
        "1",
        "1",
        "2",
        "5",
        "8",
        "",
        "copy0",
        "lonely",
        "new1",
        "new2",
        "gone",
        None,
    ]
    page_ops = ["put"] * 6 + ["delete", "delete", "PUT", "touch", None]
    page_edits, link_edits = [], []
    for i in range(40):
        timestamps = (rng.choice([None, *map(at, range(6))]), at(rng.uniform(0, 80)))
        body = rng.choice(
            [None, "", "77", "brand new words", *map(random_text, topics)]
        )
        page_edits.append(
            (i, *timestamps, rng.choice(doc_ids), rng.choice(page_ops), body)
        )
    link_keys = [
        *links[:8],
        *links[-12:],
        ("40", "Sport"),
        ("41", "Fresh"),
        ("nowhere", "Fresh"),
    ]
    link_ops = ["add", "remove"] * 4 + ["ADD", "review", None]
    for i in range(90):
        timestamps = (rng.choice([None, *map(at, range(6))]), at(rng.uniform(0, 80)))
        link_edits.append(
            (i, *timestamps, *rng.choice(link_keys), rng.choice(link_ops))
        )

    link_lines = [
        f'"{doc_id}","{category}"' for doc_id, category in links[:70]
    ] + EDGE_CASE_LINK_LINES
    labels = [("en", "a"), ("de", "b"), (None, "a"), ("", None), (None, None)]
    return {
        "page_lines": make_page_line_rows(lines),
        "category_links": links,
        "link_lines": list(enumerate(link_lines + link_lines[:2])),
        "query_texts": list(enumerate(texts)),
        "query_requests": requests + requests[::5],
        "page_edits": page_edits + page_edits[::4],
        "link_edits": link_edits + link_edits[::4],
        "documents": [
            (n, body, *labels[n % 5]) for n, body in enumerate(texts + texts[::-1])
        ],
        "benchmark": list(enumerate(texts)),
    }


def make_empty_vocabulary_tables() -> Tables:
    """Build a dataset whose dump contains no words, so its texts and links match nothing."""
    return {
        "page_lines": make_page_line_rows([make_page_line(1, "1234"), "stray"]),
        "category_links": [("1", "Numbers")],
        "query_texts": [(1, "ball")],
        "benchmark": [(1, "ball")],
    }


def make_zero_idf_tables() -> Tables:
    """Build a dataset with one word on every line (IDF 0) and too few links to fill the top k."""
    bodies = ["the", "the the", "the", "the ball", "the", "the goal ball", "the moss"]
    texts = ["the", "the ball", "moss"]
    return {
        "page_lines": make_page_line_rows(
            [make_page_line(i, body) for i, body in enumerate(bodies)]
        ),
        "category_links": [(str(i), "All") for i in range(5)] + [("3", "Sport")],
        "query_texts": list(enumerate(texts)),
        "query_requests": [(i, at(1), at(1), text) for i, text in enumerate(texts)],
    }
