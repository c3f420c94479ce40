"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "an ber cho da el fu gi ho in jo ka lu mé no or pü qui ra so tu".split()

# Column names that the operators use internally, plus one that needs quoting.
_CLASHING_COLUMNS = "row digest copies size count spans signals group term anchor shard slot ids partition _salt a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(_SYLLABLES) + "x"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows with null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    duplicate_row = (-5, generate_text(901, 70))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t "),
        (-4, generate_text(900, 30_000)),
        duplicate_row,
        duplicate_row,
        (-6, generate_text(902, 60)),
        (-6, generate_text(903, 60)),
        (None, generate_text(904, 60)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, lang, source) tuples; lang and source default to null."""
    full_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_COLUMNS).coalesce(3).checkpoint()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in _CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def sort_rows_null_safe(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by repr so that nulls are comparable."""
    return sorted(map(tuple, rows), key=repr)
