"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row row_key lot copy shard size score label quality toxic kept spans candidates words votes fingerprint origin
    start key budget target _salt""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wa ze an en".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice("the of and to in a is that for with".split())
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(min(10, n_words - start)))
        for start in range(0, n_words, 10)
    )
    return "".join(
        f"{sentence.capitalize()}.{rng.choice('   ' + chr(10))}"
        for sentence in sentences
    ).rstrip()


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, empty, blank, non-ASCII and long text, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, generate_text(1, 60)),
        (None, None),
        (4, generate_text(2, 80)),
        (4, generate_text(2, 80)),
        (4, generate_text(3, 50)),
        (-5, "one"),
        (
            2**40,
            "Émile  ΟΔΥΣΣΕΥΣ, it's\u00a0a\u2003b 語 😀 e\u0301.\n\nNext \x00 line <|endoftext|> end, 12,5 ",
        ),
        (6, generate_text(4, 40_000)),
        (7, "x" * 20_000),
    ]


def make_documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows. `clashing` adds columns that collide with internal ones."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    df = spark.createDataFrame(table).coalesce(3)
    return (
        df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else df
    )


def make_skewed_documents(
    spark: SparkSession, doc_id: int | None, text: str, n_copies: int
) -> DataFrame:
    """Build `n_copies` duplicates of one row plus twice as many rows with the same text, across many partitions."""
    id_col = F.when(F.col("id") % 3 == 0, F.lit(doc_id)).otherwise(F.col("id"))
    return spark.range(3 * n_copies, numPartitions=12).select(
        id_col.alias("doc_id"), F.lit(text).alias("text")
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
