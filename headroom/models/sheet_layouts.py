"""Column name inference for headerless sheets, based on patterns in cell values."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lit,
    lower,
    map_from_entries,
    map_keys,
    posexplode,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from headroom.functions.cells import find_missing_names
from headroom.functions.text import tidy_text
from headroom.layouts import REQUIRED_PRICE_COLUMNS
from headroom.operators.dedup import top_n_per_key
from headroom.operators.filters import drop_blank_keys
from headroom.operators.joins import lookup_join
from headroom.runtime import checkpoint
from headroom.sources.sheets import (
    SHEET_COLUMNS,
    infer_layout,
    load_stored_table,
    unknown_sheets,
)

_COLUMN_KEY = ("sheet_id", "column_no")


class SheetRecoveryResult(NamedTuple):
    """Recovered ``rows``, and the skipped sheets (``left_out``) with their size and ``missing_columns``."""

    rows: DataFrame
    left_out: DataFrame


def _count_cell_features(cells_df: DataFrame, keys: list[str]) -> DataFrame:
    """Count the features of non-blank cells per key: character pattern, first word, last word and hour of day."""
    text = col("cell")
    digits_masked = regexp_replace(text, r"\d+", "9")
    words = lower(digits_masked)
    features = {
        "shape": regexp_replace(
            regexp_replace(digits_masked, r"\p{Lu}+", "A"), r"\p{Ll}+", "a"
        ),
        "first": regexp_extract(words, r"\A[^ _]*", 0),
        "last": regexp_extract(words, r"(?:\A|[ _])([^ _]*+)\z", 1),
        "hour": regexp_substr(text, lit(r"\d\d?(?=:\d\d)")),
    }
    feature_tokens = array_compact(
        array(*[concat(lit(f"{kind}:"), value) for kind, value in features.items()])
    )
    values_df = drop_blank_keys(
        cells_df.groupBy(*keys, "cell").count().withColumn("cell", tidy_text(text)),
        ["cell"],
    )
    occurrences_df = values_df.select(
        *keys, "count", explode(feature_tokens).alias("trait")
    )
    return occurrences_df.groupBy(*keys, "trait").agg(F.sum("count").alias("n"))


def fit_column_feature_weights(training_df: DataFrame) -> DataFrame:
    """Learn the weight of each feature (``trait``) for each ``column_name`` from rows with known columns.

    A feature's weights sum to 1. Counts are normalized per column, so rare columns are not underweighted.
    """
    cells_df = training_df.unpivot([], list(SHEET_COLUMNS), "column_name", "cell")
    counts_df = checkpoint(_count_cell_features(cells_df, ["column_name"]))
    totals_df = counts_df.groupBy("column_name").agg(F.sum("n").alias("total"))
    frequency = col("n") / col("total")
    weight = frequency / F.sum(frequency).over(Window.partitionBy("trait"))
    # Safe to broadcast: there is one total for each of the fifteen sheet columns.
    return counts_df.join(broadcast(totals_df), "column_name").select(
        "trait", "column_name", weight.alias("weight")
    )


def infer_column_names(
    sheets_df: DataFrame, weights_df: DataFrame, min_confidence: float = 0.3
) -> DataFrame:
    """Infer a name for each non-blank column, using each name at most once per sheet.

    ``confidence`` is the mean weight of the column's features for that name. Names are assigned greedily
    by descending confidence. A column gets a null name if no available one reaches ``min_confidence``.
    """
    cells_df = sheets_df.select(
        "sheet_id", posexplode("cells").alias("column_no", "cell")
    )
    counts_df = checkpoint(_count_cell_features(cells_df, list(_COLUMN_KEY)))
    totals_df = counts_df.groupBy(*_COLUMN_KEY).agg(F.sum("n").alias("total"))
    scores_df = (
        lookup_join(counts_df, weights_df, ["trait"], "inner")
        .groupBy(*_COLUMN_KEY, "column_name")
        .agg(F.sum(col("n") * col("weight")).alias("votes"))
    )
    candidates_df = (
        scores_df.join(totals_df, list(_COLUMN_KEY))
        .withColumn("confidence", F.round(col("votes") / col("total"), 6))
        .filter(col("confidence") >= min_confidence)
    )
    # At most fourteen columns can be assigned to other names, so the top fifteen candidates per name suffice.
    order_by = [desc("confidence"), "column_no"]
    top_candidates_df = top_n_per_key(
        candidates_df, ["sheet_id", "column_name"], order_by, len(SHEET_COLUMNS), "rank"
    )
    pair = struct(
        (-col("confidence")).alias("order"), "column_no", "column_name", "confidence"
    )

    def assign_if_available(acc: Column, pair: Column) -> Column:
        is_assigned = array_contains(
            acc["column_no"], pair["column_no"]
        ) | array_contains(acc["column_name"], pair["column_name"])
        return when(is_assigned, acc).otherwise(array_append(acc, pair))

    ranked_df = top_candidates_df.groupBy("sheet_id").agg(
        sort_array(collect_list(pair)).alias("pairs")
    )
    matches_df = ranked_df.select(
        "sheet_id",
        inline(aggregate("pairs", F.slice("pairs", 1, 1), assign_if_available)),
    )
    return totals_df.join(matches_df, list(_COLUMN_KEY), "left").select(
        *_COLUMN_KEY, "column_name", "confidence"
    )


def infer_unknown_layouts(sheets_df: DataFrame) -> DataFrame:
    """Infer column names for sheets with an unknown layout, training on the sheets that have a header."""
    return _infer_unknown_column_names(sheets_df, checkpoint(infer_layout(sheets_df)))


def _infer_unknown_column_names(
    sheets_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    weights_df = fit_column_feature_weights(
        load_stored_table(sheets_df, layouts_df.filter(col("layout") == "headed"))
    )
    return infer_column_names(
        lookup_join(sheets_df, unknown_sheets(layouts_df), ["sheet_id"], "semi"),
        weights_df,
    )


def rescue_unknown_sheets(sheets_df: DataFrame) -> SheetRecoveryResult:
    """Recover unknown-layout sheets through ``load_stored_table`` when all required columns can be inferred.

    The remaining unknown-layout sheets are reported with their missing required columns.
    """
    layouts_df = checkpoint(infer_layout(sheets_df))
    named_columns_df = _infer_unknown_column_names(sheets_df, layouts_df).filter(
        col("column_name").isNotNull()
    )
    names_by_index = map_from_entries(
        collect_list(struct("column_no", "column_name"))
    ).alias("by_place")
    max_index = coalesce(array_max(map_keys("by_place")), lit(0))
    names = transform(
        sequence(lit(0), max_index), lambda index: try_element_at("by_place", index)
    )
    inferred_df = checkpoint(
        unknown_sheets(layouts_df)
        .join(
            named_columns_df.groupBy("sheet_id").agg(names_by_index), "sheet_id", "left"
        )
        .withColumn("names", names)
        .withColumn(
            "missing_columns",
            array_join(find_missing_names("names", REQUIRED_PRICE_COLUMNS), ","),
        )
    )
    is_complete = col("missing_columns") == ""
    valid_df = inferred_df.filter(is_complete).select(
        "sheet_id",
        lit("inferred").alias("layout"),
        size("names").alias("n_cells"),
        lit(0).alias("first_row"),
        "names",
    )
    return SheetRecoveryResult(
        load_stored_table(sheets_df, valid_df),
        inferred_df.filter(~is_complete).drop("by_place", "names"),
    )
