"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.frames import create_df

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_id block n_bytes size count start end ids spans matches language document carried score kept draw rank hex "
    "split shard length a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ta re mi on ul ver sa ni do ké lo an"
) -> str:
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_words(text: str, n_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def edge_case_docs(long_doc_words: int = 20_000) -> list[Doc]:
    """Return documents with null, empty, blank and long texts, special characters, duplicate rows/ids and null ids."""
    duplicate_text = generate_text(901, 70)
    return [
        (-3, None),
        (901, duplicate_text),
        (901, duplicate_text),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "Word"),
        (
            905,
            "no break  ÀÉ İ 日本語　🍺🍺 \x00 \x1c <|endoftext|> it's.\r\n\nEnd,   x ",
        ),
        (906, generate_text(906, long_doc_words)),
        (907, "x" * 3_000),
        (908, generate_text(908, 60)),
        (908, generate_text(909, 60)),
        (None, generate_text(910, 60)),
        (None, None),
        (2**62, "12 34 !?"),
    ]


def documents(
    docs: Iterable[tuple], schema: str = "doc_id bigint, text string", splits: int = 3
) -> DataFrame:
    """Create a DataFrame of ``docs`` with ``splits`` partitions and extra columns to expose name collisions."""
    df = create_df(schema, docs).repartition(splits)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def find_consecutive_runs(positions: Iterable[int]) -> list[dict]:
    """Return the maximal runs of consecutive ``positions`` as half-open intervals."""
    runs: list[dict] = []
    for position in sorted(set(positions)):
        if runs and runs[-1]["end"] == position:
            runs[-1]["end"] += 1
        else:
            runs.append({"start": position, "end": position + 1})
    return runs


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_equal_unordered(actual: Iterable, expected: Iterable) -> None:
    """Assert that both iterables contain the same values with the same counts, ignoring order."""
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
