"""Helpers for building small test tables. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row doc name node group copy site page line lines drop kept language leaks lot ticket run "
    "partition end ids host verdict vector digest place body candidates count a.b"
).split()


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame that also includes all ``CLASHING_COLUMNS``."""
    return with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions with an operator's internal columns."""
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def stored(data_dir: Path, **tables: DataFrame) -> str:
    """Write tables as Parquet in the layout the queries expect and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def sample_rows(data_root: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        data_root / "sf0.01" / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def query_duckdb(statement: str, data_dir: Path) -> list[tuple]:
    """Run a SQL statement in DuckDB on the Parquet tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(statement).fetchall()


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate ``num_words`` space-separated random words from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def make_edge_case_texts(first_id: int) -> list[tuple]:
    """Return (id, text) rows with null, empty, long, duplicate and hard-to-tokenize values."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "word",
        "Two  WORDS",
        "ÉCOLE Straße İstanbul ΟΔΟΣ J\u030c e\u0301 \u0301x",
        "no\u00a0break\u2028line\x1cfile\x85next\x00nul 😀 漢字",
        "it's <|endoftext|> they'll've 1,234.5!!",
        "x" * 50_000,
        generate_text(0, 40_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[3],
        (rows[4][0], generate_text(1, 30)),
        (None, generate_text(2, 30)),
        (None, None),
    ]


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            component_by_node[left] |= component_by_node[right]
            component_by_node.update(
                dict.fromkeys(component_by_node[right], component_by_node[left])
            )
    return {node: frozenset(members) for node, members in component_by_node.items()}
