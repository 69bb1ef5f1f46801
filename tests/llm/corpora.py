"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key row words spans size start label node score rate edit turn profile term word mask guess a.b".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "?!",
    "One",
    "ÉCOLE Straße İ 𝒳\x00y z",
    "a\x0bb\x0cc\x1cd\r\ne",
)


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a random word sequence that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}x" for _ in range(n_words))


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Replace randomly chosen words with new words unique to the seed."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"m{seed}y{i}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def with_ids(texts) -> list[tuple]:
    return list(enumerate(texts))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding ``n_chars`` and ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    dtypes = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in padded_rows], dtype)
        for i, (name, dtype) in enumerate(dtypes.items())
    }
    columns["n_chars"] = pa.array(
        [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
    )
    columns |= {
        name: pa.array(["mine"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in records(df)}


def assert_preserves_columns(result: DataFrame, docs: DataFrame) -> list[dict]:
    """Assert that the input schema and extra columns are preserved and ``n_chars`` is correct; return the rows."""
    assert result.dtypes == docs.dtypes
    rows = records(result)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in rows
    )
    return rows


def runs(positions) -> list[tuple[int, int]]:
    """Merge consecutive integers into (start, end) ranges, with exclusive ends."""
    covered = set(positions)
    starts = [pos for pos in covered if pos - 1 not in covered]
    ends = [pos + 1 for pos in covered if pos + 1 not in covered]
    return list(zip(sorted(starts), sorted(ends)))


def as_pairs(spans: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]
