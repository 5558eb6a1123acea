"""Parse the province dictionary (``code name`` lines) and look up province names by code."""

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize
from tillstream.operators.lookup import Lookup, estimate_size_bytes


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """Parse (code, name) rows, keeping the last line for each code. Lines missing either are skipped.

    Fields are delimited by single spaces. Codes are strings, so '041' and '41' are distinct.
    """
    entries_df = project(
        lines,
        "line_no",
        code="get(split(line_text, ' '), 0)",
        name="get(split(line_text, ' '), 1)",
    ).filter("code != '' AND name != ''")
    return summarize(entries_df, "code", name="max_by(name, line_no)")


def load_dictionary(lines: DataFrame) -> Lookup:
    """Build the lookup for ``with_province_name``, using the size of the raw lines as its size bound."""
    entries_df = parse_dictionary(lines).toDF("entry_code", "entry_name")
    return Lookup(entries_df, estimate_size_bytes(lines, "line_text"))


def with_province_name(
    df: DataFrame,
    province_lookup: Lookup,
    output_col: str = "province",
    default: str = "''",
) -> DataFrame:
    """Add the name for each row's ``province_code``, or the SQL expression ``default`` if unknown."""
    joined_df = province_lookup.attach(df, "province_code = entry_code")
    name_expr = f"coalesce(entry_name, {default}) AS {output_col}"
    return joined_df.selectExpr("* EXCEPT (entry_code, entry_name)", name_expr)
