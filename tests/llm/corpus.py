"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address band bucket changed component_id content first hash ids kept listed_id n_tokens rank row score shard size "
    "spans tile _shard"
).split()

# Edge cases that tokenizers often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "We're here, they've gone; I'll stay. 'Tis 're' and ''ll!",
    "two  spaces,\n\n\nblank lines \n and a tail   ",
    "no-break \xa0 space  em\u3000ideographic\x85next\x1c\x1d files\x00nul",
    "Café café ΟΔΟΣ İstanbul İ. \u0958, STRASSE ǅ ﬁ ①½ 12345",
    "日本語のテキスト、한국어 🙂👩\u200d👩\u200d👧 عربى",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|><|endoftext| <|endoftext|><|endoftext|>",
    "a" * 301 + " " + "ab" * 90 + "!" * 77,
]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns that collide with internal names."""
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def with_edge_case_ids(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign sequential IDs from 0, then append a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(texts),
        (4, texts[4]),
        (5, "the same id again"),
        (None, "no id at all"),
    ]


def words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    edited_words = text.split(" ")
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = random_text(rng, 1)
    return " ".join(edited_words)
