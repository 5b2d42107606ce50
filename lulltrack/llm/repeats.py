"""Skew-tolerant numbering of the duplicate rows of each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.llm.documents import join_results, alias_columns, unique_column_name
from lulltrack.llm.steps import checkpoint_rows, with_exclusive_prefix_sum

# A document with more rows than this is a hot key, and is numbered in runs of this length.
RUN_ROWS = 1_000

# Maximum number of hot keys split into runs. Any remaining key holds under 0.1% of all rows.
_MOST_CROWDS = 1_000


def join_with_duplicate_index(
    docs: DataFrame, keys: dict[str, Column], results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Join like ``join_results``, adding a zero-based ``repeat`` index among rows with equal keys.

    ``keys`` must come from ``document_keys``, and the ``rows`` column of ``results_df`` holds the
    number of input rows per result. Hot keys are split into runs that are joined and numbered in
    separate tasks to avoid skew.
    """
    hot_keys_df = results_df.filter(F.col("rows") > RUN_ROWS).orderBy(
        F.desc("rows"), "tag"
    )
    hot_tags = [row.tag for row in hot_keys_df.select("tag").take(_MOST_CROWDS)]
    if not hot_tags:
        return join_results(docs, keys, results_df, number_repeats=True)
    is_hot_key = keys["tag"].isin(hot_tags)
    unskewed_df, result_col = join_results(
        docs.filter(~is_hot_key), keys, results_df, number_repeats=True
    )
    skewed_df = _join_by_runs(
        docs.filter(is_hot_key), keys, results_df.filter(F.col("tag").isin(hot_tags))
    )
    return unskewed_df.union(skewed_df), result_col


def _join_by_runs(
    docs: DataFrame, keys: dict[str, Column], results_df: DataFrame
) -> DataFrame:
    run_key_col = unique_column_name(docs, "_run_of")
    key_fields = keys | {"run": F.expr(f"monotonically_increasing_id() div {RUN_ROWS}")}
    # Run IDs depend on physical row position, so checkpoint them before they are read twice.
    docs = checkpoint_rows(
        docs.withColumn(run_key_col, F.struct(*alias_columns(key_fields)))
    )
    run_keys = {name: F.col(run_key_col)[name] for name in key_fields}
    runs_df = docs.groupBy(*alias_columns(run_keys)).count()
    runs_df = with_exclusive_prefix_sum(
        runs_df, "tag", ["run"], "count", "earlier"
    ).drop("count")

    joined_df, result_col = join_results(
        docs, run_keys, runs_df.join(results_df, list(keys)), number_repeats=True
    )
    result = F.col(result_col)
    indexed_result = result.withField(
        "repeat", result["earlier"] + result["repeat"]
    ).dropFields("earlier")
    return joined_df.withColumn(result_col, indexed_result).drop(run_key_col)
