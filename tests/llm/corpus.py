"""Builders for small test corpora. All text is synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\v\f",
    "?!",
    "x",
    "É",
    "\x00",
    "🌿 界 界 İ",
    "the",
]
# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    score line_scores n_lines n_dropped n_tokens token_ids topic probability sampled fingerprint
    block bucket digest size group count label line_hash text_hash vector host prior a b a.b
""".split()


def prose(random: Random, words: int) -> str:
    """Generate sentences of random pseudowords mixed with a few English stop words."""

    def random_word() -> str:
        if random.random() < 0.3:
            return random.choice(["the", "a", "is", "of", "and", "to"])
        return "".join(
            random.choices(["an", "er", "th", "on", "ly", "st", "ou", "re"], k=3)
        )

    return " ".join(
        random_word() + "." * (i % 9 == 8 or i == words - 1) for i in range(words)
    )


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from values for the schema's leading columns, leaving the rest null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(table("documents", rows)).coalesce(2)


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(table("labels", rows)).selectExpr(
        "doc_id", "quality AS label"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def write_corpus(data_dir: Path, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)
