"""Small test corpora. All texts, addresses and benchmark items here are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywright.session import create_small_df

SYLLABLES = {
    "north": ["sk", "ull", "orn", "ygg", "vå", "thr"],
    "south": ["ma", "lo", "ñe", "si", "cu", "ra"],
    "east": ["жи", "ко", "ву", "щё", "да", "ны"],
}

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = "score hash salt row key kept count size rank words spans fingerprint ids length offset found host".split()


def generate_text(seed: int, n_words: int, language: str = "south") -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words
    ).capitalize()


LONG_TEXT = generate_text(0, 90_000)

# Null and empty texts, null and duplicate ids, a duplicate row, and a text that is longer than a block.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "?!"),
    (9005, "One"),
    (
        9006,
        "İstanbul ẞ \u212a ΟΔΟΣ e\u0301 \u00a0 漢字 😀 it's\x00zero <|endoftext|>x 123",
    ),
    (9007, LONG_TEXT),
    (9008, generate_text(9008, 30)),
    (9008, generate_text(9008, 30)),
    (9008, generate_text(9009, 30)),
    (None, generate_text(9010, 30)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with an extra column for each name in ``COLLIDING_COLUMN_NAMES``."""
    return create_small_df(spark, rows, schema).select(
        "*", *[lit("other").alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


def split_words(text: str | None) -> list[str]:
    """Lowercase A-Z, then split the text into runs of a-z, digits and non-ASCII characters."""
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def count_rows(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, converting lists and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
