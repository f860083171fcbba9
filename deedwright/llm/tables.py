"""Read corpus tables from a data directory, where each is stored as ``<name>.parquet``.

=================  ====================================================
``documents``      ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``         ``doc_id``, ``toxic`` (0 or 1), for a subset of documents
``benchmark``      ``item_id``, ``text``
``embeddings``     ``vec_id``, ``embedding``
``pages``          ``page_id``, ``url``, ``html``
``conversations``  ``conv_id``, ``turn``, ``role``, ``text``
=================  ====================================================
"""

from pyspark.sql import DataFrame, SparkSession

from deedwright.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full corpus table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))
