"""Read lookup files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import project, summarize
from tillstream.storage import materialize

LINE_SCHEMA = "line_no bigint, line_text string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read (line_no, line_text) rows from a text file or a ``.parquet`` table with that schema."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return _number_lines(spark.read.text(path))


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers in file order, even when different tasks read the file's splits."""
    if len(text_df.inputFiles()) > 1:
        raise ValueError(
            "a lookup must be one file, since the order of its lines matters"
        )
    lines_df = materialize(
        project(
            text_df,
            line_text="value",
            file="_metadata.file_path",
            split_start="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
        )
    )
    split_offsets_df = project(
        summarize(
            lines_df, "file", "split_start", lines="count(*)", last_serial="max(serial)"
        ),
        "split_start",
        correction="sum(lines) OVER (PARTITION BY file ORDER BY split_start) - last_serial",
    )
    joined_df = lines_df.join(split_offsets_df, "split_start")
    return project(joined_df, line_no="serial + correction", line_text="line_text")
