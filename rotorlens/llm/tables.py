"""Schemas and a reader for the corpus tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rotorlens.llm.kernels import limit_arrow_batch_size
from rotorlens.operators.sizing import spread
from rotorlens.sources.storage import require_path
from rotorlens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id string, text string",
}


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select only the columns in the schema of `table_name` and cast them to their declared types."""
    return df.select(
        *(
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[table_name])
        )
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it is too small and has too few files to use all cores.

    Every pass over a repartitioned table reshuffles all its text, so tables with at least one file per core
    are not repartitioned.
    """
    limit_arrow_batch_size(spark)
    df = spark.read.parquet(
        require_path(spark, table_path(data_dir, table_name), f"the {table_name} table")
    )
    if len(df.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return conform_to_schema(df, table_name)
    return spread(conform_to_schema(df, table_name), least_task_bytes=1 << 20)
