"""Read and write grids: spreadsheet contents as rows of ``row_no`` and ``cells``, with no header assumed."""

from collections import Counter
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    length,
    lit,
    lpad,
    posexplode,
    regexp_extract,
    row_number,
    size,
    substring_index,
    transform,
    url_encode,
)

from headroom.functions.cells import (
    pad_or_truncate,
    is_blank_row,
    string_array_literal,
    make_names_unique,
    without_trailing_empties,
)
from headroom.functions.csv_text import to_csv_record, csv_records, csv_values
from headroom.functions.text import or_empty
from headroom.operators.columns import make_column_names_unique
from headroom.operators.joins import lookup_join
from headroom.operators.ordering import add_position_across_partitions, file_write_order
from headroom.runtime import write_scratch_table
from headroom.sources.filesystem import Folder
from headroom.sources.mounted import read_documents, write_lines

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def export_grids(
    sheets: DataFrame,
    path: str,
    rows_per_file: int = 100_000,
    by: Sequence[str] = ("sheet_id",),
    as_csv: bool = False,
) -> None:
    """Write each grid as headerless CSV to its own partition folder, such as ``path/sheet_id=<id>``.

    ``path`` must not exist. A grid with up to ``rows_per_file`` rows is written as one file. Larger
    grids are split across multiple files and tasks, with file names that sort in row order. With
    ``as_csv``, the files are named sequentially from ``rows-00000.csv``.
    """
    chunk_index = floor(col("row_no") / rows_per_file)
    if as_csv and (root := Folder(sheets.sparkSession, path).mounted_path()):
        lines = sheets.select(
            *by,
            "row_no",
            chunk_index.alias("stretch"),
            to_csv_record("cells").alias("line"),
        )
        write_lines(_with_file_names(lines, by), root, ["row_no"])
        return
    sorted_rows = sheets.repartitionByRange(*by, chunk_index).sortWithinPartitions(
        *by, "row_no"
    )
    lines = sorted_rows.select(*by, to_csv_record("cells").alias("line"))
    lines.write.partitionBy(*by).option("maxRecordsPerFile", rows_per_file).text(path)
    if as_csv:
        rename_parts_to_csv(sheets.sparkSession, path)


def _with_file_names(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign an output ``file`` to each row chunk (``stretch``), numbered consecutively even if ``row_no`` has gaps."""
    values = {
        name: coalesce(url_encode(col(name).cast("string")), lit(_NULL_PARTITION_VALUE))
        for name in by
    }
    partition_path = concat_ws(
        "/", *[concat(lit(f"{name}="), value) for name, value in values.items()]
    )
    with_folder = lines.withColumn("folder", partition_path).fillna({"stretch": 0})
    file_no = row_number().over(Window.partitionBy("folder").orderBy("stretch")) - 1
    chunks = (
        with_folder.select("folder", "stretch")
        .distinct()
        .withColumn("file_no", file_no)
    )
    numbered = lookup_join(
        with_folder,
        chunks.filter(col("file_no") != col("stretch")),
        ["folder", "stretch"],
    )
    digits = coalesce("file_no", "stretch").cast("string")
    padded = lpad(digits, greatest(length(digits), lit(5)), "0")
    return numbered.select(
        concat("folder", lit("/rows-"), padded, lit(".csv")).alias("file"),
        "row_no",
        "line",
    )


def rename_parts_to_csv(spark: SparkSession, path: str) -> None:
    """Rename the part files written by ``export_grids`` sequentially from ``rows-00000.csv`` in each grid's folder."""
    export_folder = Folder(spark, path)
    file_counts = Counter()
    for entry in sorted(export_folder.tree(), key=lambda name: (len(name), name)):
        folder, _, name = entry.rpartition("/")
        if name.startswith("part-"):
            export_folder.rename(entry, f"{folder}/rows-{file_counts[folder]:05}.csv")
            file_counts[folder] += 1


def read_grid(
    spark: SparkSession, path: str, by: Sequence[str] = ("sheet_id",)
) -> DataFrame:
    """Read the output of ``export_grids`` into the ``by`` columns, ``row_no`` and ``cells``.

    Row order is reconstructed from the files alone. Trailing empty cells are dropped.
    """
    if root := Folder(spark, path).mounted_path():
        documents = read_documents(spark, root, ("part-", "rows-"))
    else:
        scan = spark.read.text(
            path,
            wholetext=True,
            recursiveFileLookup=True,
            pathGlobFilter="{part,rows}-*",
        )
        documents = scan.withColumn("path", col("_metadata.file_path"))
    keys = {name: regexp_extract("path", f".*/{name}=([^/]*)/", 1) for name in by}
    keys |= {
        "sheet_id": keys["sheet_id"].cast("long"),
        "file": substring_index("path", "/", -1),
    }
    rows, _ = write_scratch_table(
        _parse_csv_documents(documents.withColumns(keys).drop("path")), "grid-rows"
    )
    numbered = add_position_across_partitions(
        rows, "file", file_write_order("file"), "index", by
    )
    row_no = (col("position") - 1).alias("row_no")
    return numbered.select(
        *by, row_no, without_trailing_empties("cells").alias("cells")
    )


def read_workbook(spark: SparkSession, path: str, book_id: int = 0) -> DataFrame:
    """Read a folder with one CSV file per tab as a workbook. Tabs are ordered by file name."""
    documents = spark.read.text(path, wholetext=True, pathGlobFilter="*.csv")
    file_names = sorted(
        (uri.rpartition("/")[2] for uri in documents.inputFiles()), key=unquote
    )
    tab_index = (
        array_position(string_array_literal(file_names), col("file")) - 1
    ).cast("int")
    tab_names = string_array_literal(
        unquote(file_name).removesuffix(".csv") for file_name in file_names
    )
    return _parse_csv_documents(
        documents.withColumn("file", col("_metadata.file_name"))
    ).select(
        lit(book_id).cast("long").alias("book_id"),
        tab_index.alias("tab_index"),
        get(tab_names, tab_index).alias("tab_name"),
        col("index").cast("long").alias("row_no"),
        "cells",
    )


def _parse_csv_documents(documents: DataFrame) -> DataFrame:
    records = posexplode(csv_records("value", keep_blank=True)).alias("index", "record")
    return (
        documents.select("*", records)
        .withColumn("cells", csv_values("record"))
        .drop("value", "record")
    )


def fit_row_width(grid: DataFrame, width: Column | int) -> DataFrame:
    """Truncate long rows to ``width`` cells and pad short ones with empty cells."""
    return grid.withColumn("cells", pad_or_truncate("cells", width))


def align_rows_with_headers(
    grids: DataFrame, headers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each grid's data rows as the ``by`` columns, ``row_no``, and equal-length ``names`` and ``cells``.

    ``headers`` provides each grid's ``header_row`` and its ``cells``. Blank rows and rows above the
    header are dropped. Duplicate column names (case-insensitive) get a suffix.
    """
    unique_names = make_names_unique(
        concat(
            string_array_literal(["row_no"]),
            transform("cells", lambda cell: or_empty(cell)),
        )
    )
    header_lookup = headers.select(
        *by, "header_row", F.slice(unique_names, 2, size("cells")).alias("names")
    )
    data_rows = lookup_join(grids, header_lookup, by, "inner").filter(
        col("row_no") > col("header_row")
    )
    cells = transform(
        pad_or_truncate("cells", size("names")), lambda cell: or_empty(cell)
    )
    return data_rows.select(*by, "row_no", "names", cells.alias("cells")).filter(
        ~is_blank_row("cells")
    )


def grid_to_table(grid: DataFrame, header_row: int = 0) -> DataFrame:
    """Apply ``align_rows_with_headers`` to a single grid and return ``row_no`` plus one column per header cell."""
    grid = grid.withColumn("_grid", lit(0))
    header = (
        grid.filter(col("row_no") == header_row)
        .limit(1)
        .withColumnRenamed("row_no", "header_row")
    )
    column_names = [
        name or "" for (cells,) in header.select("cells").collect() for name in cells
    ]
    cells = [get("cells", index) for index in range(len(column_names))]
    data_rows = align_rows_with_headers(grid, header, ["_grid"])
    return make_column_names_unique(
        data_rows.select("row_no", *cells).toDF("row_no", *column_names)
    )
