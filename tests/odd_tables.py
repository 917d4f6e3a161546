"""Small synthetic edge-case tables: hot keys, duplicates, ties, nulls, invalid vectors, extreme ids and timestamps."""

import math
import random
from pathlib import Path

from tests.helpers import instant, generate_points, write_tables

_NAMES = [
    None,
    "",
    "null",
    "fig",
    "Fig",
    "fig ",
    "fig\t",
    "maxPartitionSize",
    "\uff56",
    "\U0001d42f",
]
_TIMES = [
    None,
    *map(
        instant,
        [
            "1582-10-10T05:00",
            "1969-12-31T23:59:59.999999",
            "2025-03-03",
            "2025-03-09T23:59",
        ],
    ),
]
_TEXT_PIECES = [
    "a",
    "b,",
    "A",
    "\t",
    "\U0001d42f",
    "\uff56",
    " ",
    " ",
    " ",
    "\n",
    "\r",
    "\r\n",
]
_RECORD_LINES = [
    "0 fig",
    "+0 plum x",
    "-1  fig",
    "7",
    "",
    " 3 fig",
    "3\tfig",
    "99999999999999999999 fig",
    "500 fig ",
]
_POINT_LINES = [
    "1,2",
    " 1e1 , -0.0,,",
    "+3,.5",
    "1,2,3",
    "1,,2",
    "NaN,1",
    "1e999,0",
    "x,y",
    "",
]


def write_edge_case_tables(folder: Path) -> str:
    """Write all edge-case tables with deterministic contents."""
    rng = random.Random(1)

    def make_ids(n: int) -> list[int]:
        patterned_ids = [i * rng.choice([1, 64_000]) for i in range(-n // 2, n // 2)]
        return rng.sample([-(2**63), 2**63 - 1, *patterned_ids[2:]], n)

    def sample_skewed(values: list, n: int) -> list:
        return rng.choices(values, [len(values) / 2] + [1] * (len(values) - 1), k=n)

    def make_vectors(n: int, dim: int, shapes=("clusters", "grid")) -> list:
        invalid = [
            None,
            [],
            [1.0] * (dim + 1),
            *([x] * dim for x in (None, math.nan, math.inf, -math.inf)),
        ]
        valid = [
            vec for shape in shapes for vec in generate_points(shape, n, dim).values()
        ]
        return rng.sample(invalid + rng.sample(valid, n - len(invalid)), n)

    def make_texts(n: int) -> list:
        return [
            None,
            *(
                "".join(rng.choices(_TEXT_PIECES, k=rng.randrange(25)))
                for _ in range(n - 1)
            ),
        ]

    def make_line_rows(choices: list[str]) -> list[tuple]:
        return list(
            zip(
                make_ids(60),
                sample_skewed(["a.txt", "A.txt", "b.txt"], 60),
                sample_skewed(choices, 60),
            )
        )

    load_numbers = [2**31 - 1, -5]
    feed_rows = list(
        zip(
            make_ids(200),
            sample_skewed([None, 1], 200),
            sample_skewed(_TIMES, 200),
            sample_skewed(load_numbers, 200),
            make_vectors(200, 2),
        )
    )
    records = list(
        zip(
            sample_skewed(make_ids(80), 200),
            sample_skewed(_NAMES, 200),
            sample_skewed(_TIMES, 200),
            sample_skewed(load_numbers, 200),
        )
    )
    shapes = ["grid", "shell", "line", "copies", "far", "clusters"]
    set_rows = [
        (-i, vec)
        for i, shape in enumerate(shapes)
        for vec in make_vectors(30, 1 + i, [shape])
    ]
    return write_tables(
        folder,
        record_lines=make_line_rows(_RECORD_LINES),
        point_lines=make_line_rows(_POINT_LINES),
        corpus_docs=list(
            zip(
                make_ids(120),
                sample_skewed(_NAMES, 120),
                sample_skewed(_TIMES, 120),
                sample_skewed(load_numbers, 120),
                make_texts(120),
            )
        ),
        documents=list(zip(make_ids(40), make_texts(40))),
        class_records=records + records[:50],
        map_points=list(
            zip(
                make_ids(600),
                sample_skewed([None, *range(90)], 600),
                make_vectors(600, 2),
            )
        ),
        point_feed=feed_rows + feed_rows[:50],
        feature_points=list(
            zip(
                make_ids(300),
                sample_skewed(_NAMES, 299) + ["lone"],
                make_vectors(300, 32),
            )
        ),
        set_points=[
            (point_id, *row) for point_id, row in zip(make_ids(len(set_rows)), set_rows)
        ],
        embeddings=list(zip(make_ids(40), make_vectors(40, 64))),
        hubs=list(zip(make_ids(12), make_vectors(12, 2, ["grid"]))),
        sites=list(zip(make_ids(40), make_vectors(40, 2, ["grid"]))),
    )
