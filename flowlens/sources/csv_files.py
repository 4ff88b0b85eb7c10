"""Read and write CSV files with headers, used to pass daily tables between pipeline stages and to analysts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from flowlens.errors import InputError
from flowlens.sources.files import HadoopFileSystem

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(table: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Overwrite a CSV directory, writing ISO dates, nulls as empty fields and booleans as ``True`` or ``False``.

    If ``order`` is given, the output is range-partitioned and sorted, so reading files in name order yields sorted rows.
    """
    formatted_booleans = {
        name: F.initcap(F.col(name).cast("string"))
        for name, dtype in table.dtypes
        if dtype == "boolean"
    }
    output_df = table.orderBy(*order) if order else table
    output_df.withColumns(formatted_booleans).write.mode("overwrite").options(
        **_CSV_OPTIONS
    ).csv(path)


def scan_csv(
    spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read all columns of a CSV file or directory, as strings unless ``infer_types`` is set.

    An unquoted empty field is read as null, and a quoted one as an empty string.
    """
    if not HadoopFileSystem(spark).exists(path):
        raise InputError(f"there is no CSV file at {path}")
    options = {
        "inferSchema": infer_types,
        "multiLine": multi_line,
        "enforceSchema": False,
        "nullValue": "\0",
    }
    return spark.read.options(**_CSV_OPTIONS, **options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, single_line: bool = False
) -> DataFrame:
    """Read the schema's columns by name, regardless of their order in the file. Values that fail to cast become null.

    String columns may contain line breaks, so they require multiline mode, which makes files non-splittable. Set
    ``single_line`` to avoid this when no record spans multiple lines.
    """
    fields = StructType.fromDDL(schema)
    has_string_columns = any(isinstance(field.dataType, StringType) for field in fields)
    raw_df = scan_csv(spark, path, multi_line=has_string_columns and not single_line)
    missing_columns = [name for name in fields.names if name not in raw_df.columns]
    if missing_columns:
        raise InputError(
            f"{path} lacks the columns {missing_columns}; it has {raw_df.columns}"
        )
    return raw_df.selectExpr(
        *(
            f"try_cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`"
            for f in fields
        )
    )
