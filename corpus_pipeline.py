"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, data_dir)``, and ``run`` materializes its output as Parquet for the
next stage. All stages except the last preserve the input columns. Null ids, null texts and
duplicate rows follow the conventions in ``lulltrack.llm``, and every stage accepts empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.llm.decontamination import find_contamination
from lulltrack.llm.documents import unique_column_name
from lulltrack.llm.jobs import NUM_SHARDS, read, build_rotating_schedules
from lulltrack.llm.language import fit_language_model, identify_languages
from lulltrack.llm.mixing import sort_by_training_order, schedule_documents
from lulltrack.llm.sharding import assign_shards, write_shards
from lulltrack.llm.simhash import drop_near_duplicates
from lulltrack.llm.steps import run_steps, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language ID model on the ``lang`` labels and drop the documents it rejects.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    classified like any other row.
    """
    model = fit_language_model(docs)
    return _apply_preserving_columns(
        docs, lambda df: identify_languages(df, model).filter("NOT rejected")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the lowest id in each connected component.

    Fingerprints are connected if their Hamming distance is at most 4. Duplicate rows collapse to
    one, and all texts with no words form a single component.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Documents with null or empty text are kept. Items with null or empty text never match.
    """
    benchmark_df = read(spark, data_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample 150% of the corpus word count in curriculum order, using each document at most twice.

    A null source is treated as a separate source. Texts with no words are excluded, and ties are
    broken by id.
    """
    schedules = build_rotating_schedules(docs)
    return _apply_preserving_columns(
        docs, lambda df: sort_by_training_order(schedule_documents(df, schedules))
    )


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting existing columns with those names.

    Slots follow the input row order, so every shard preserves the curriculum order. Input that is
    not read directly from Parquet files is first materialized in its current order.
    """
    if not _is_file_backed(docs):
        docs = materialize(docs, "ordered")
    position_col = unique_column_name(docs, "_place")
    positioned_df = docs.withColumn(position_col, _file_row_position(docs))
    return assign_shards(positioned_df, NUM_SHARDS, order=F.col(position_col)).drop(
        position_col
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    steps = {name: partial(stage, spark, data_dir=data_dir) for name, stage in STAGES}
    return run_steps(read(spark, data_dir, "documents"), steps)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per shard"
    )
    arguments = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    )
    write_shards(run(builder.getOrCreate(), arguments.data_dir), arguments.output)


def _is_file_backed(docs: DataFrame) -> bool:
    try:
        docs.select(_file_row_position(docs))
    except AnalysisException:
        return False
    return True


def _file_row_position(docs: DataFrame) -> Column:
    """Return a row's write position as a struct of task id, file index and row index."""
    metadata = docs.metadataColumn("_metadata")
    task_id, file_index = (
        F.regexp_extract(metadata["file_name"], _PART_FILE_PATTERN, group).try_cast(
            "bigint"
        )
        for group in (1, 2)
    )
    return F.struct(
        task_id.alias("task"),
        file_index.alias("file"),
        metadata["row_index"].alias("row"),
    )


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform to ``doc_id``, ``text`` and ``source``, then restore the input columns.

    The remaining columns are packed into a struct so that the transform cannot overwrite them.
    """
    input_cols = [name for name in docs.columns if name in ("doc_id", "text", "source")]
    passthrough_cols = [name for name in docs.columns if name not in input_cols]
    struct_col = unique_column_name(docs, "_carried")
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in passthrough_cols]
    result_df = transform(
        docs.select(*input_cols, F.struct(*quoted_cols).alias(struct_col))
    )
    return result_df.select(
        *[
            name if name in input_cols else F.col(struct_col)[name].alias(name)
            for name in docs.columns
        ]
    )


if __name__ == "__main__":
    main()
