"""Synthetic documents for the tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

FUNCTION_WORDS = (
    "the the the the of of and and to to a in is that it for was on with as".split()
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya zen lor min tas".split()

# Whitespace, Unicode scripts and special tokens that operators often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces and others\u0085\x1c ",
    "it's 'twas they're ''s don't've I'LL\t'd",
    "naïve Ünïcödé İß 中文字符 русский 😀👍🏽 \U00010000 \x00 �",
    "<|endoftext|> a<|endoftext|><|endoftext|>  <s></s> <unk> <0x41> ▁ a▁▁b",
    "line\r\nline\r\nline\n\n1234567890 3.14 !!!???",
]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences that mix synthetic words with English function words."""
    rng = random.Random(seed)

    def sample_word() -> str:
        return rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else generate_word(rng)

    words = [sample_word() for _ in range(num_words)]
    sentences = (
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: list
) -> DataFrame:
    """Build a DataFrame of English web documents with IDs from 0; `columns` overrides defaults."""
    count = len(texts)
    defaults = {
        "doc_id": range(count),
        "lang": ["en"] * count,
        "source": ["web"] * count,
    }
    string_type = pa.string()
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": string_type,
            "lang": string_type,
            "source": string_type,
        }
    )
    return spark.createDataFrame(
        pa.table(defaults | columns | {"text": texts}, schema)
    ).coalesce(3)


def with_conflicting_columns(docs: DataFrame, names: str) -> DataFrame:
    """Add columns with edge-case names and types, plus the whitespace-separated `names`."""
    edge_case_columns = {
        "a.b `c`": create_map(lit("key"), lit(1)),
        "_input_0": lit("theirs"),
        "nothing": lit(None),
    }
    return docs.withColumns(
        edge_case_columns | {name: lit("theirs") for name in names.split()}
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of a column, ordered by `doc_id`."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]
