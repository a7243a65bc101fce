"""Shared utilities and conventions for document operators.

A documents table has an integer ``doc_id``, a string ``text`` and any number of other columns. Unless an operator
documents otherwise:

* Every input row is returned once, with all its columns. Output columns overwrite input columns of the same name.
* Null text is treated as empty, and empty input produces an empty result. Texts are never truncated.
* Ids need not be unique. Every row is a document, so a repeated row is an exact duplicate. Null ids sort last.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinglake.llm.arrays import BLOCK_SIZE, iter_block_slices
from pinglake.session import settings
from pinglake.sources.parquet import save
from pinglake.workspace import create_scratch_folder, scratch_scope

Columns = Mapping[str, object]
"""Equal-length columns keyed by name, each an Arrow array, a NumPy array or a list."""

NULL_ID = 2**63 - 1
ROW_KEY = ["row_id", "row_hash"]


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which sort by id and match only for rows with the same id and text."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(NULL_ID)).alias("row_id"),
        F.xxhash64(doc_id, text()).alias("row_hash"),
    ]


def join_on_row_key(documents: DataFrame, values_df: DataFrame, name: str) -> DataFrame:
    """Left join column ``name`` from ``values_df``, which must be unique on ``ROW_KEY``. Unmatched rows get null."""
    lookup_df = values_df.select(F.struct(*ROW_KEY, name).alias(name))
    join_condition = [
        key_col == F.col(name)[field] for key_col, field in zip(row_key(), ROW_KEY)
    ]
    return (
        documents.drop(name)
        .join(lookup_df, join_condition, "left")
        .withColumn(name, F.col(name)[name])
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns."""
    name = temp_column_name()
    nested_df = df.withColumn(name, struct)
    return nested_df.withColumns(
        {field: F.col(name)[field] for field in nested_df.schema[name].dataType.names}
    ).drop(name)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    ddl: str,
    *inputs: Column,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``func`` to ``inputs`` in an Arrow UDF.

    ``func`` takes Arrow arrays and must return one row per input row. Only ``inputs`` are serialised to Python, and
    each call receives about ``block_size`` bytes of the first input.
    """
    schema = arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_block_slices(batch.field(0), block_size):
                yield pa.record_batch(
                    dict(func(*batch[block].flatten())), schema=schema
                ).to_struct_array()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its output.
    udf = process_batches.asNondeterministic()
    return with_struct_fields(
        df, udf(F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs))))
    )


def draw(df: DataFrame, hash_col: str, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` rows of a materialised table with the smallest 64-bit hashes in ``hash_col``.

    Pre-filters to about twice the sample size, since every task would otherwise send its own ``sample_size`` rows.
    """
    fraction = min(1, (2 * sample_size + 100) / max(df.count(), 1))
    return (
        df.where(F.col(hash_col) <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(hash_col)
        .limit(sample_size)
    )


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage, where it survives executor loss, and return the stored table.

    Shuffle files are released immediately, so a job only needs enough disk for its largest step.
    """
    return materialize_and_clean_up(df.sparkSession, lambda: df)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_df`` as ``store`` does, then delete the intermediate tables it stored."""
    output_uri = create_scratch_folder(spark, "step").uri
    with scratch_scope(), settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return save(
            build_df(),
            output_uri,
            compression="zstd",
            **{"parquet.block.size": 16 << 20},
        )
