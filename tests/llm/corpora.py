"""Small synthetic corpora and related test helpers."""

import hashlib
import random
import re
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Edge cases for word-level and byte-level tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "it's  two\t\tspaces \n\nand\r\nbreaks\x0b\x0c, end.\n\n",
    "b\x00c \x1c\x1f d\x85e  f   g  　h",
    "ÉCOLE İstanbul ΟΔΟΣ Straße ǅ é ́x Привет",
    "日本語のテキスト 🌟🌟 ١٢٣ Ⅷ ½",
    "a<|endoftext|>b \n\n<|endoftext|>  <|startoftext|>. <|ENDOFTEXT|> <|endoftext",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa ........... 1234567890 x.y,z;'ll 'S!?",
    "#*$%&|<> 123 ...",
]

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row rest doc version copy row_id spans fingerprint n_words n_bytes kept rule score label position ids host"
    " basket page message passages piece digest fault mentions value a.b"
).split()


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) rows and add the `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_retained_docs(result: DataFrame) -> list[tuple]:
    """Collect the ids and texts that a filter retained, asserting that the extra columns are unchanged."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = result.collect()
    assert all(
        list(row[2:]) == [f"own {name}" for name in CONFLICTING_COLUMNS] for row in rows
    )
    return sort_nulls_first(row[:2] for row in rows)


def sort_nulls_first(tuples) -> list[tuple]:
    """Sort tuples with nulls first, in the same order as `tests.comparison.rows`."""
    return sorted(
        map(tuple, tuples),
        key=lambda row: [(value is not None, value) for value in row],
    )


def random_text(seed: object, n_words: int, letters: str = ascii_lowercase) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs Python on the executors."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def make_conversations_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (`conv_id`, `turn`, `role`, `text`) rows and add the `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), "conv_id bigint, turn bigint, role string, text string"
        )
    )


def to_message_rows(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Flatten conversations, given as lists of (role, text), into one row per message."""
    return [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
