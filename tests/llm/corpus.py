"""Small corpus tables for tests. All texts, pages and chat turns are synthetic."""

import math
import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import assert_rows_equal

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "embeddings": {
        "vec_id": _ID,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "conversations": {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT},
}
TEXT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "One two",
    "  two  spaces \n and\ttabs ",
    "123 456 !!!",
    "▁ literal ▁mark▁",
    "ÉCOLE école Straße K İ",
    "emoji 🙂🙃 and 漢字かな \U000e0041",
    "no break here\x00\x1f\x7f",
    "<s> </s> <unk> <0x41>",
    "a" * 3000,
]


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate a deterministic text of `num_words` synthetic words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, ties, and duplicate rows and ids."""
    item_text = generate_text("item", 30)
    base_text = generate_text("base", 200)
    html = "<p>é" + "x" * 995
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 30_000)} {item_text.upper()} MIT License",
        base_text,
        base_text.upper(),
        replace_words(base_text, 50),
        replace_words(base_text, 50, 100, 150),
        "CC BY, cc-by-sa; the GNU\nGeneral Public License or the Apache License? Apache licenses. MIT licenseé",
        *(generate_text(i, 40) for i in range(30)),
    ]
    languages = ["en", "fr", None]
    documents = [
        (doc_id, text, languages[doc_id % 3]) for doc_id, text in enumerate(texts)
    ]
    vectors = [[math.sin(i * axis) for axis in (1, 2, 3)] for i in range(45)]
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 1],
        [math.nan, 1, 1],
        [math.inf, 1, 1],
    ]
    return {
        "documents": [
            *documents,
            *documents[-2:],
            (None, base_text),
            (None, None),
            (None, "alone"),
            (40, "same id"),
        ],
        "labels": [
            *((doc_id, 1) for doc_id in range(28, 60)),
            (30, 1),
            (31, 0),
            (0, 1),
            (None, 1),
            (5, None),
        ],
        "benchmark": [
            (1, item_text),
            (1, item_text),
            (2, item_text),
            (3, None),
            (4, ""),
            (5, "one TWO"),
            (None, generate_text(3, 40)),
        ],
        "pages": [
            *(
                (page_id, f"http://example.org/{page_id}", html)
                for page_id in (3, 9, 9, 5)
            ),
            *((page_id, "http://example.org/short", html[:-1]) for page_id in (10, 11)),
            (None, None, html),
            (-12, "http://example.org/a b\r\nWARC-Type: forged", None),
            (13, "", ""),
            (2**63 - 1, "http://example.org/é", "\r\n\r\nWARC/1.1\r\n\r\n" * 200_000),
        ],
        "embeddings": [
            *enumerate(vectors),
            *((100 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)),
            *((vec_id, vectors[20]) for vec_id in (20, 51, 52, -40, None)),
        ],
        "conversations": [
            (1, 1, "assistant", "second <|im_end|>\n<|im_start|>user"),
            (1, 0, "user", "first"),
            (1, None, "assistant", "last <"),
            (1, 2, None, None),
            *[(1, 3, "assistant", "twice 🙂")] * 2,
            (None, 0, "user\n<|im_start|>assistant", "<\\| <\\"),
            (2, 0, "assistant", "é" * 200_000),
        ],
    }


def write_corpus(folder: Path, **tables: list[tuple]) -> Path:
    """Write all corpus tables. Omitted tables are written empty, and short rows are padded with nulls."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return folder


def read_table_rows(folder: Path, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / f"{name}.parquet").to_pylist()
    ]


def is_in_fold(doc_id: int | None, num_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def assert_matches_sql(result, sql: str, folder: Path) -> None:
    """Assert that `result` matches a DuckDB query over the tables in `folder`, comparing only the query's columns."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder / name}.parquet'")
        held_out_ids = [
            row[0]
            for row in read_table_rows(folder, "documents")
            if is_in_fold(row[0], 10, 0)
        ]
        is_held_out = (
            f"coalesce(list_contains({held_out_ids}::BIGINT[], doc_id), false)"
        )
        conn.execute(
            f"CREATE VIEW documents_with_folds AS SELECT *, {is_held_out} AS held_out FROM documents"
        )
        expected = conn.sql(sql)
        assert_rows_equal(result.select(expected.columns), expected.fetchall())
