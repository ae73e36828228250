"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq

from civiclake.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "key",
        "digest",
        "row_id",
        "kept",
        "size",
        "host",
        "salt",
        "words",
        "count",
    ),
    *(
        "place",
        "copies",
        "length",
        "score",
        "bucket",
        "node",
        "winner",
        "group_size",
        "a.b c",
    ),
)


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "zu"),
):
    rng = random.Random(seed)
    words = (rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def documents(spark, rows):
    """Create a DataFrame from (id, text) rows, optionally followed by language and source."""
    return create_small_dataframe(
        spark, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read_sample_rows(sample_data, table="documents", scale="sf0.01"):
    return pq.read_table(sample_data / scale / f"{table}.parquet").to_pylist()


# Nulls in every column, empty and very long texts, duplicate texts, and fully duplicated rows.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", "en", ""),
    (4, "12 + 34 = 46 !!! #*$%&|<>", "fr", "web"),
    (5, generate_text(5, 40), "en", "web"),
    (5, generate_text(5, 40), "en", "web"),
    (-6, generate_text(5, 40), None, "books"),
    (None, generate_text(7, 30), "fr", None),
    (None, generate_text(8, 30), "fr", "books"),
    (2**62, generate_text(9, 60_000), "en", "books"),
    (10, "x" * 70_000, "en", "web"),
    (
        11,
        "Ünï 森林 🌻 a b é \x00 İ <|endoftext|> " + generate_text(11, 12),
        "de",
        "wéb",
    ),
]
