"""Generate a small shop dataset of edge cases. All IDs, text, URLs and malformed lines are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests import png_files

HOT_ITEM, HOT_USER = "HOT", "busy"
ITEMS = [
    HOT_ITEM,
    "A",
    "a",
    " A",
    "10",
    "9",
    "_x",
    ".x",
    "a:b",
    "ｚ",
    "😀",
    "\\N",
    'q,"r"\n',
    "a.png",
    "cut",
    "bare",
]
USERS = [
    "",
    " ",
    "\\N",
    "null",
    "two\r\nlines",
    '"',
    "ｚ",
    "😀",
    *(f"u{i}" for i in range(70)),
]
FRAGMENTS = (
    "The Shoes are GREAT!",
    "T-shirt doesn't fit",
    "can't wear",
    "I cannot, gonna've lemme.",
    "hats... socks.. x.y",
    "twins' scarves'.",
    "a---b c--d",
    "1,200 at 10:30, ok,,no:",
    "Café cafe\u0301",
    "size\u00a0L\u2003xl",
    "<b>wool</b>&amp;",
    "“cozy” isn’t",
    "line\nbreak\ttab",
    "'s n't ''",
    "don't's a.'s",
    "under_score ½",
    "as leaves xs",
    "😀",
    "𝐬𝐨𝐟𝐭 𝐬 ｚｚ 生地",
)
LEXICON = [
    ("the", True, None),
    ("are", True, None),
    ("does", True, "doe"),
    ("not", True, None),
    ("can", True, None),
    ("shoes", False, "shoe"),
    ("hats", False, "hat"),
    ("socks", False, "sock"),
    ("leaves", False, "hats"),
    ("as", False, "the"),
    ("xs", False, "x"),
    ("wool", False, None),
]
TERMS = [
    "shoe",
    "great",
    "fit",
    "hat",
    "hats",
    "café",
    "wool",
    "x",
    "xl",
    "𝐬𝐨𝐟𝐭",
    "ｚｚ",
    "never",
]
# (input size, number of units) for each layer.
LAYERS = {
    "interaction": (64, 16),
    "text": (0, 64),
    "image": (48, 256),
    "content": (320, 128),
    "hybrid_hidden": (145, 64),
    "hybrid_out": (64, 1),
    "ids_hidden": (17, 64),
    "ids_out": (64, 1),
}
EDGE_CASE_LINES = [
    "",
    "   ",
    "null",
    "7",
    '"text"',
    "[{}]",
    "{}",
    ' \t{"asin": "A"} ',
    '{"asin": "A"} x',
    '{"asin": "A"}{}',
    '{"asin": "A"}, {}',
    '{"asin": "A"}, 5]',
    "{'asin': 'A'}",
    '{"asin": "A",}',
    '{"asin": "A',
    '{asin: "A"}',
    '{"asin": 5}',
    '{"ASIN": 5}',
    '{"overall": NaN}',
    '{"overall": 05}',
    '{"overall": "5"}',
    '{"overall": 1e0}',
    '{"unixReviewTime": 1.0}',
    '{"unixReviewTime": 1e3}',
    '{"unixReviewTime": 9223372036854775808}',
    '{"unixReviewTime": -86401, "overall": 4.10}',
    '{"summary": ["a", null, "b"], "title": []}',
    '{"summary": [null], "brand": [null]}',
    '{"summary": ["a", 1], "title": [["a"]]}',
    '{"imageURL": "one"}',
    '{"summary": {"a": 1, "a": 2}, "brand": true}',
    '{"x": "\\q"}',
    '{"description": "[\\"not a list\\"]", "reviewText": "\\ud83d\\ude00\\n"}',
    '{"description": "", "imageURL": [null], "extra": {"asin": 1}, "": 0}',
    '{"vote": 1, "vote": "many"}',
]

_TEXTS = pa.list_(pa.string())
_VECTOR = pa.list_(pa.float32())
_TIME = pa.timestamp("us", "UTC")
_START = datetime(2025, 1, 1, tzinfo=timezone.utc)
_URLS = [
    "https://shop.example/v1.0/ok.JPG?x=1.2",
    "HTTPS://shop.example/sixth.png#a.b",
    "https://shop.example/seventh.png",
    "http://shop.example/second.png",
    "https://shop.example/gone.png",
    "https://shop.example/v1.0/none",
    "https://shop.example/empty.png",
    "https://shop.example/.hidden",
    "https://shop.example/dot.",
    "",
]


def write(output_dir: Path) -> None:
    draw = random.Random(7)
    rng = np.random.default_rng(7)
    tables = {
        "reviews": _make_reviews(draw),
        "products": _make_products(draw),
        "review_lines": _make_lines(draw, _make_review_record, 260),
        "product_lines": _make_lines(draw, _make_product_record, 90),
        "lexicon": _table(
            LEXICON, word=pa.string(), is_stop=pa.bool_(), lemma=pa.string()
        ),
        "outside_scores": _make_scores(draw),
        "training_log": _make_training_log(draw),
        "documents": _table(
            enumerate(_make_text(draw) for _ in range(40)),
            doc_id=pa.int64(),
            text=pa.string(),
        ),
        "embeddings": _table(
            enumerate(
                [
                    [1, 0.1, None],
                    [2, 0.1, math.nan, 4],
                    [3, 0.1, math.inf],
                    [],
                    None,
                    [3],
                ]
            ),
            vec_id=pa.int64(),
            embedding=_VECTOR,
        ),
        **_pictures(rng),
        **_make_model_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _table(rows, **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def _make_text(draw: random.Random) -> str | None:
    return draw.choice(
        [None, "", "  ", *[" ".join(draw.choices(FRAGMENTS, k=draw.randint(1, 5)))] * 6]
    )


def _make_review(draw: random.Random) -> tuple:
    """Generate a review with skewed keys: the hot item and hot user each appear in about a third of rows."""
    item_id = (
        HOT_ITEM
        if draw.random() < 0.33
        else draw.choice([*ITEMS, "", None, *[f"rare{draw.randrange(16)}"] * 5])
    )
    user_id = (
        HOT_USER
        if draw.random() < 0.33
        else draw.choice([*USERS, None, None, f"once{draw.randrange(99)}"])
    )
    rating = draw.choice(
        [1.0, 2.0, 2.5, 3.0, 4.0] * 2 + [5.0] * 12 + [None, math.nan, math.inf]
    )
    review_time = draw.choice(
        [None, -1, 1_600_000_000, 1_672_531_199, 1_704_067_199, 1_704_067_200]
    )
    return item_id, user_id, rating, _make_text(draw), _make_text(draw), review_time


def _make_reviews(draw: random.Random) -> pa.Table:
    rows = [_make_review(draw) for _ in range(420)]
    rows += rows[:10] + [
        (HOT_ITEM, HOT_USER, 5.0, "word " * 6_000 + "ending " + "'" * 3_000, None, 0)
    ]
    return _table(
        ((3 * i - 50, *row) for i, row in enumerate(rows)),
        review_id=pa.int64(),
        item_id=pa.string(),
        user_id=pa.string(),
        rating=pa.float64(),
        review_text=pa.string(),
        summary=pa.string(),
        review_time=pa.int64(),
    )


def _make_product(draw: random.Random) -> tuple:
    def make_urls() -> list | None:
        return draw.choice(
            [None, [], [None, _URLS[0]], *[draw.choices(_URLS, k=2)] * 5]
        )

    unsafe_ids = ["", "..", "../outside", "x" * 300, None]
    item_id = (
        "unheld"
        if draw.random() < 0.3
        else draw.choice(ITEMS + unsafe_ids + ["rare1", "rare2"])
    )
    description = draw.choice(
        [None, None, [], [None], [_make_text(draw), None, _make_text(draw)]]
    )
    return (
        item_id,
        draw.choice([None, _make_text(draw)]),
        draw.choice([None, "Wool & Co."]),
        description,
        make_urls(),
        make_urls(),
    )


def _make_products(draw: random.Random) -> pa.Table:
    rows = [
        (HOT_ITEM, None, None, None, None, None),
        *(_make_product(draw) for _ in range(139)),
    ]
    rows.append((HOT_ITEM, "Hats", None, ["wool"], None, None))
    return _table(
        ((2 * i + 1, *row) for i, row in enumerate(rows)),
        product_row=pa.int64(),
        item_id=pa.string(),
        title=pa.string(),
        brand=pa.string(),
        description=_TEXTS,
        image_urls_hi=_TEXTS,
        image_urls=_TEXTS,
    )


def _make_review_record(draw: random.Random, received: datetime) -> dict:
    *values, review_time = _make_review(draw)
    review_time = draw.choice(
        [
            review_time,
            int(received.timestamp())
            - draw.choice([0, 604_799, 604_800, 604_801, -99_999_999]),
        ]
    )
    return dict(
        zip(
            (
                "asin",
                "reviewerID",
                "overall",
                "reviewText",
                "summary",
                "unixReviewTime",
            ),
            (*values, review_time),
        )
    )


def _make_product_record(draw: random.Random, received: datetime) -> dict:
    return dict(
        zip(
            ("asin", "title", "brand", "description", "imageURLHighRes", "imageURL"),
            _make_product(draw),
        )
    )


def _make_lines(draw: random.Random, make_record, n_records: int) -> pa.Table:
    rows = []
    for line_id, line in enumerate(EDGE_CASE_LINES + [None] * n_records):
        received = _START + timedelta(
            days=draw.randrange(28), milliseconds=draw.choice([0, 0, 1, 86_399_999])
        )
        raw_line = json.dumps(make_record(draw, received)) if line is None else line
        rows.append((line_id, f"day-{received.day}.json.gz", received, raw_line))
    rows += draw.sample(rows, 25) + [rows[-1]] * 60
    draw.shuffle(rows)
    return _table(
        rows,
        line_id=pa.int64(),
        file_name=pa.string(),
        received_at=_TIME,
        raw_line=pa.string(),
    )


def _pictures(rng: np.random.Generator) -> dict[str, pa.Table]:
    def make_png() -> bytes:
        return png_files.make_random_picture(rng)

    files = {f"{item_id}.png": make_png() for item_id in ITEMS[:-1]} | {
        "bare": make_png(),
        "cut.jpg": make_png()[:-30],
    }
    files |= {
        "A.jpg": make_png(),
        "orphan.": make_png(),
        ".orphan.crc": b"",
        "page.gz": b"<html>",
    }
    files["tail.png"] = make_png()[:-1]
    responses = [
        (_URLS[0], 1, 200, None, make_png()),
        (_URLS[1], 1, None, "timeout", None),
        (_URLS[1], 6, 200, None, make_png()),
        (_URLS[2], 7, 200, None, make_png()),
        (_URLS[3], 2, 200, None, make_png()),
        (_URLS[4], 1, 404, None, b"gone"),
        (_URLS[4], 2, 200, None, make_png()),
        (_URLS[5], 1, 200, None, make_png()),
        (_URLS[6], 1, 200, None, None),
        (_URLS[7], 1, 204, None, None),
    ]
    return {
        "image_files": _table(
            ((name, _START, content) for name, content in files.items()),
            file_name=pa.string(),
            modified_at=_TIME,
            content=pa.binary(),
        ),
        "url_responses": _table(
            responses,
            url=pa.string(),
            attempt=pa.int32(),
            status=pa.int32(),
            failure=pa.string(),
            body=pa.binary(),
        ),
    }


def _make_model_tables(rng: np.random.Generator) -> dict[str, pa.Table]:
    def make_vector(dim: int) -> list[float]:
        return rng.normal(0, 0.2, dim).tolist()

    entities = [(user_id, "user") for user_id in [HOT_USER, "A", *USERS[:40]]] + [
        (item_id, "item") for item_id in ITEMS[:12]
    ]
    embeddings = [(*entity, make_vector(32), make_vector(32)) for entity in entities]
    embeddings += [
        ("bare", "item", [0.0] * 32, make_vector(32)),
        ("twin", "item", *embeddings[-1][2:]),
    ]
    units = [
        (name, unit, *make_vector(1), make_vector(n_inputs))
        for name, (n_inputs, n_units) in LAYERS.items()
        for unit in range(n_units)
    ]
    terms = [(term, 1.0 + i, make_vector(64)) for i, term in enumerate(TERMS)]
    return {
        "model_embeddings": _table(
            embeddings,
            entity_id=pa.string(),
            kind=pa.string(),
            mf_vec=_VECTOR,
            nn_vec=_VECTOR,
        ),
        "model_terms": _table(
            terms, term=pa.string(), idf=pa.float64(), weights=_VECTOR
        ),
        "model_layers": _table(
            units[::-1],
            layer=pa.string(),
            unit=pa.int32(),
            bias=pa.float32(),
            weights=_VECTOR,
        ),
    }


def _make_scores(draw: random.Random) -> pa.Table:
    rows = [("flat", 3 * i - 50, 0.1, _START) for i in range(30)]
    rows += [("pair", 1240, 1.0, _START), ("unusable", 1240, None, _START)]
    for _ in range(500):
        scorer = draw.choice(["a", "A", "../up", "é +%2F*=", ""])
        review_id = draw.choice(
            [1240, 3 * draw.randrange(60) - 50, 3 * draw.randrange(60) - 50, 2]
        )
        prediction = draw.choice(
            [None, math.nan, -math.inf, *[draw.uniform(-1, 7)] * 12]
        )
        rows.append(
            (
                scorer,
                review_id,
                prediction,
                _START + timedelta(hours=draw.choice([0, 23, 24])),
            )
        )
    return _table(
        rows + rows[::9],
        scorer=pa.string(),
        review_id=pa.int64(),
        prediction=pa.float64(),
        scored_at=_TIME,
    )


def _make_training_log(draw: random.Random) -> pa.Table:
    """Generate a training log in which some runs have epoch numbers sparse enough to span several chunks."""
    rows = []
    for run_id in range(30):
        stride = draw.choice([1, 20_000])
        trend = draw.choice([0, 0.02])
        for epoch in sorted(draw.sample(range(1, 50), draw.choice([1, 10, 11, 40]))):
            for restart in range(draw.choice([1, 1, 2])):
                finite_losses = (
                    [round(draw.random() - trend * epoch, 1)] * (run_id % 5) * 4
                )
                val_loss = draw.choice([None, math.nan, -math.inf, *finite_losses])
                hyperparams = 16 << restart, 128 << (run_id % 5 == 0)
                logged_at = _START + timedelta(hours=restart)
                rows.append(
                    (
                        run_id,
                        epoch * stride,
                        logged_at,
                        *hyperparams,
                        0.1 + 0.2,
                        1e-310,
                        None,
                        val_loss,
                        1e22,
                        0.0,
                    )
                )
    metric_types = dict.fromkeys(
        ("loss", "rmse", "mae", "val_loss", "val_rmse", "val_mae"), pa.float64()
    )
    return _table(
        rows + rows[::7],
        run_id=pa.int64(),
        epoch=pa.int32(),
        logged_at=_TIME,
        emb_size=pa.int32(),
        batch_size=pa.int32(),
        **metric_types,
    )
