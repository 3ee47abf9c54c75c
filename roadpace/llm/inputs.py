"""Read corpus tables and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from roadpace.session import ensure_min_parallelism
from roadpace.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``. It should have at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_min_parallelism(read_corpus(spark, data_dir, "documents"))


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
