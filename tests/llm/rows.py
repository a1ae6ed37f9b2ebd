"""Small document tables that the tests build."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that a table may carry besides; their names are ones that a careless join would use too.
EXTRA = ("key", "_key", "_id", "_copies", "_copy", "_part", "_row", "label", "bucket", "taken", "size", "_language", "first_id")

WORDS = {
    "en": "the river runs through a quiet valley where people have always built their houses near water and wood".split(),
    "de": "der Fluss fließt durch ein ruhiges Tal und die Menschen bauen ihre Häuser seit jeher nahe am Wasser".split(),
    "fr": "la rivière traverse une vallée tranquille où les gens ont toujours construit leurs maisons près de l'eau".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Made-up text in one language: the same for the same seed."""
    pick = random.Random(f"{seed} {lang}")
    return " ".join(pick.choice(WORDS[lang]) + (".\n" if pick.random() < 0.05 else "") for _ in range(words))


def distinct_prose(seed: int, words: int) -> list[str]:
    """Made-up words of which hardly any repeats."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(words)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of (doc_id, text, lang, source)."""
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, tiny and long texts, signs beyond 16 bits, repeated rows."""
    return [
        (1, None, None, None), (2, "", "en", "web"), (3, " \n\n\t", "en", None), (4, "x", None, "web"),
        (5, "😀 naïve\r\n\r\nçedilla 😀😀", "fr", "books"), (6, prose(6, 4000), "en", "web"), (6, prose(6, 4000), "en", "web"),
        (7, prose(6, 4000), "en", "code"), (None, prose(8, 60, "de"), "de", "books"), (None, None, None, None),
        (9, "0" * 3000, None, "web"), (10, "\x00\x01 <|endoftext|>   end", "en", "code"),
    ]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """The table with extra columns of every name in EXTRA."""
    return rows.selectExpr("*", *(f"'kept' as `{name}`" for name in EXTRA))
