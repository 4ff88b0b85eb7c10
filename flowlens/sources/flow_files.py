"""Parse raw CSV files, stored one file per row, into typed records.

Spark's CSV reader applies one header to all the files of a scan. These files each have their own header, so they are
split with regular expressions and every line is parsed using the column positions of its own file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.parsing import evaluate_once, parse_day, parse_number

# A cell may start with a quoted section, inside which commas and newlines are not delimiters.
_CELL_PATTERN = r'(?: *+"(?:[^"]++|"")*+")?+[^,\n]*+'
_LINE_PATTERN = rf"(?=[^\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_REQUIRED_COLUMNS = ("day", "eth_inflow", "eth_outflow")


def _split_cells(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )


def _unquote_cell(cell: Column) -> Column:
    return F.trim(F.regexp_replace(cell, r'(?s)^ *"(.*)" *\z', "$1"))


def parse_file_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per data line, or a single row with a null ``line_no`` for a file with no data lines.

    ``line`` is the raw text, and ``day`` is null for invalid lines. ``file_fault`` holds any file-level error that
    can be detected without parsing the data lines.
    """
    lines = F.regexp_extract_all(
        F.replace("body", F.lit("\r\n"), F.lit("\n")), F.lit(_LINE_PATTERN), 0
    )

    def extract_cell(name: str) -> Column:
        return _unquote_cell(F.expr(f"get(cells, int({name}_at) - 1)")).alias(name)

    return (
        files_df.select("file_id", evaluate_once(lines).alias("lines"))
        .withColumn(
            "header",
            evaluate_once(F.transform(_split_cells(F.get("lines", 0)), _unquote_cell)),
        )
        .selectExpr(
            "file_id",
            *(
                f"array_position(header, '{name}') AS {name}_at"
                for name in _REQUIRED_COLUMNS
            ),
            """CASE WHEN header IS NULL THEN 'empty_file'
                    WHEN NOT array_contains(header, 'day') THEN 'no_day_column'
                    WHEN size(lines) = 1 THEN 'no_rows' END AS file_fault""",
            "slice(lines, 2, array_size(lines)) AS lines",
        )
        .select("*", F.posexplode_outer("lines").alias("place", "line"))
        .withColumn("cells", _split_cells(F.col("line")))
        .withColumn(
            "text", evaluate_once(F.struct(*map(extract_cell, _REQUIRED_COLUMNS)))
        )
        .select(
            "file_id",
            "file_fault",
            F.expr("bigint(place + 1) AS line_no"),
            "line",
            parse_day(F.col("text.day")).alias("day"),
            parse_number(F.col("text.eth_inflow")).alias("eth_inflow"),
            parse_number(F.col("text.eth_outflow")).alias("eth_outflow"),
        )
    )
