"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage reads the previous stage's output. All but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.llm.decontamination import flag_contamination
from deedwright.llm.documents import apply_preserving_columns
from deedwright.llm.line_dedup import remove_duplicate_lines
from deedwright.llm.mixing import mix_sources
from deedwright.llm.near_dedup import drop_near_duplicates
from deedwright.llm.tables import read_table
from deedwright.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from deedwright.runtime import stash


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, duplicate rows are treated alike, and no column is modified.
    """
    model = train_toxicity(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return apply_preserving_columns(
        docs,
        ["toxicity"],
        lambda df: score_toxicity(df, model).filter(F.col("toxicity") < THRESHOLD),
    )


def cut_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks duplicated from earlier documents, and drop documents this leaves blank.

    ``n_chars`` is recomputed for modified texts. All other rows, including those with null or
    empty text, are unchanged.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_modified = F.size("removed_blocks") > 0
        length = F.when(is_modified, F.length("text").cast("long")).otherwise(
            F.col("n_chars")
        )
        deduped_df = remove_duplicate_lines(df).filter(
            ~is_modified | F.col("text").rlike(r"\S")
        )
        return deduped_df.withColumn("n_chars", length)

    return apply_preserving_columns(
        docs, ["removed_blocks", "copied_from"], deduplicate_lines
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, duplicate rows are treated alike, and no column is modified.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs,
        ["leaks"],
        lambda df: flag_contamination(df, benchmark).filter("size(leaks) = 0"),
    )


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to a mixture of the same size with nearly balanced sources. See ``mix_sources``."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_copied_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_target),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Intermediate results are materialized as Parquet tables in the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, stash(docs) if index else docs, sf_dir)
    return docs
