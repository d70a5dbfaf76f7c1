"""Small test corpora and helpers. All texts and addresses are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.definitions import render_definition
from tillroll.llm.tasks import arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "the same twice",
    "the same twice",
    "  two  spaces,\ttabs\r\nand\n\n\nlines   ",
    "It's 'tis they're we've I'm you'll he'd ''s !'s 'S 'r",
    "'",
    "x<|endoftext|>'s  <|endoftext|><|startoftext|> <s> </s> <unk> <0x41> <|ENDOFTEXT|> <|endof",
    "text|> Stra\u00dfe \u00c9t\u00e9 E\u0301te\u0301 \u0301",
    "\u0130stanbul \u039f\u0394\u039f\u03a3",
    "\u65e5\u672c\u8a9e\u3000\U0001f600\U0001f3f3\ufe0f\u200d \u2581mark\u2581\u2581 \ufb01 \ufffd",
    "nul\x00 \x1c\x1f \x85 \xa0no-break \u2028 12,345.6 \u00b2\u0663 so,'s a.b.",
    " " * 100 + "=" * 300 + "a" * 1000,
]


def random_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa te vo an el"
) -> str:
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Texts longer than the slices a task processes: one with many words, one that is a single word.
LONG_TEXTS = [random_text(0, 200_000), random_text(1, 20_000).replace(" ", "")]


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema))


def documents(spark: SparkSession, texts: list, *conflicting_columns: str) -> DataFrame:
    """Create documents with zero-based ids, plus columns that may collide with an operator's."""
    docs = create_df(spark, list(enumerate(texts)), "doc_id long, text string")
    return docs.withColumns({name: F.lit("other") for name in conflicting_columns})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def stored(data_dir: str, name: str) -> pa.Table:
    """Read a Parquet table from a data directory, sorted by its first column."""
    table = ds.dataset(f"{data_dir}/{name}.parquet").to_table()
    return table.sort_by(table.column_names[0])


def assert_matches_sql(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the result has the same rows as a SQL definition, on the columns it selects."""
    with duckdb.connect() as connection:
        for table in set(re.findall("FROM (documents|pages)", render_definition(name))):
            connection.register(table, stored(data_dir, table))
        expected = connection.sql(render_definition(name))
        actual = result.select(*expected.columns).collect()
        assert Counter(map(tuple, actual)) == Counter(expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().simpleString()
