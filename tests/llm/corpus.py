"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "page",
        "spans",
        "identity",
        "fingerprint",
        "origin",
        "band",
        "ticket",
        "size",
        "copies",
        "strength",
    ),
    *(
        "language",
        "block",
        "measures",
        "ids",
        "position",
        "part",
        "hash",
        "key",
        "_key",
        "col",
        "a.b",
        "two words",
    ),
)

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "  Leading and TRAILING  \n",
    "no\u00a0break\u2003em\u3000wide\x1cunit\x85next\u2028line",
    "I'm sure they've said 'it's ours', haven't they? ''s 'S",
    "É ß İ ΣΟΦΟΣ e\u0301 \u0301 ﬁ 😀👩‍🔬 漢字かな ไทย \x00 \ufffd \U0010ffff",
    "one<|endoftext|>two <|endoftext|> <|startoftext|><|endoftext| <|ENDOFTEXT|>",
    "same\nsame\n\n \nsame\n \nsame \nother",
    "again " * 40,
    "z" * 5000,
    "7" * 3000,
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ta re mi no su ka lo vin der ath"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    random_words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for word in random_words
    ).strip()


def make_edge_case_rows() -> list[dict]:
    """Build rows with edge-case texts, a very long text, nulls in every column, a duplicate row and a duplicate ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed, 30 + 7 * seed) for seed in range(1, 25)),
    ]
    rows = [
        {
            "doc_id": 7 * i - 20,
            "text": text,
            "lang": ("en", "de", None)[i % 3],
            "source": "abé"[i % 3],
        }
        for i, text in enumerate(texts)
    ]
    null_id_rows = [
        {"doc_id": None, "text": generate_text(seed, 50), "lang": "en", "source": None}
        for seed in (90, 91)
    ]
    return [
        *rows,
        *null_id_rows,
        rows[-1],
        rows[-2] | {"text": generate_text(92, 45)},
        rows[20] | {"doc_id": 2**62},
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that test for name collisions."""
    return add_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )


def numbered(texts) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
        for doc_id, text in enumerate(texts)
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(data_root: Path, table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(data_root / scale / f"{table}.parquet").to_pylist()
