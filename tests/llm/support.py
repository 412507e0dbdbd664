"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from contextlib import AbstractContextManager

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarn.llm.duckdb_sql import load_sql
from tarn.llm.tables import SCHEMAS
from tarn.llm.tasks import BATCH_BYTES_CONFIG_KEY
from tarn.operators.frames import create_small_df
from tarn.session import configured
from tarn.sources.tables import get_table_path

SYLLABLES = "ba ko lu mi ne ra su té vo zü sha ting".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "it's  they'll 'S we'd've ",
    "trailing spaces  ",
    "\n\n indented\r\n\tcode(x[1]) += 2.5e3;\n",
    "naïve café \u00a0no\u2003break\u3000 \u0085 \u2028end —dash",
    "漢字かな交じり文 🙂👩\u200d👩\u200d👧 ½ Ⅷ ٣",
    "nul\x00 and \x1c\x1f controls \x7f",
    "<|endoftext|> is plain text",
]

# Column and variable names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """_salt anchor content digest document end fingerprint hash key label line lines
    n node removed root row score shard size start text_hash tokens words""".split()
)

Rows = Iterable[tuple[int | None, str | None]]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of two to four syllables. Different seeds rarely share a bigram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Return `text` with the words at `positions` replaced by `word`."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a three-partition `doc_id`/`text` DataFrame with extra columns to test name collisions."""
    docs = create_small_df(spark, list(rows), "doc_id bigint, text string").repartition(
        3
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of `df` as tuples, using a null-safe sort."""
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted`."""
    return sorted(rows, key=repr)


def read_corpus_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as row tuples, without Spark."""
    table = pq.read_table(get_table_path(data_dir, name))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run the corpus subpackage's SQL query `name` in DuckDB and return the result."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for table in SCHEMAS:
            connection.register(table, pq.read_table(get_table_path(data_dir, table)))
        return connection.sql(load_sql(name)).df()


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Lower the batch size so that even a small table is sent to Python in many batches."""
    return configured(spark, {BATCH_BYTES_CONFIG_KEY: 2000})
