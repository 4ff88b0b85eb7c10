"""Decode saved results of hosted flow queries. Response bodies are only parsed as data, never evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.parsing import evaluate_once, parse_day, parse_number
from flowlens.sources.json_bodies import SENTINEL, with_strict_document

ENVELOPE_SCHEMA = "struct<result: struct<rows: array<string>>>"

# Accepted names for a result row's date field, in priority order.
DAY_FIELD_NAMES = ("day", "date", "block_date")

_QUOTED_STRING_PATTERN = r""" "(?:[^"\\]++|\\.)*+" | '(?:[^'\\]++|\\.)*+' """
# Each match is anchored to the end of the previous one and skips quoted strings, so their contents are never replaced.
_UP_TO_UNQUOTED_WORD_PATTERN = rf"""(?sx) \G ((?: [^"'TFN]++ | {_QUOTED_STRING_PATTERN} | (?!%(word)s)[TFN] )*+) (?:%(word)s)"""
_LEADING_BRACE_PATTERN = r"""(["'])\{"""
_STRING_PARTS_PATTERN = r"""(?s)(["'])((?:[^"'\\]++|\\.|(?!\1).)*+\1)"""
_HEX_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\x(?=\p{XDigit}{2})"
_LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}
_DAY_KEY_SQL = (
    f"get(filter(array{DAY_FIELD_NAMES}, name -> map_contains_key(fields, name)), 0)"
)

# Infer a JSON value's type from its text. Assumes every string value is prefixed with SENTINEL.
_VALUE_TYPE_SQL = f"""
    CASE WHEN value IS NULL THEN 'null'
         WHEN startswith(value, '{SENTINEL}') THEN 'string'
         WHEN value IN ('true', 'false') THEN 'boolean'
         WHEN startswith(value, '[') THEN 'array'
         WHEN startswith(value, '{{') THEN 'object'
         ELSE 'number' END
"""


def _replace_unquoted_word(body: Column, word: str, replacement: str) -> Column:
    return F.regexp_replace(
        body, _UP_TO_UNQUOTED_WORD_PATTERN % {"word": word}, f"$1{replacement}"
    )


def _python_repr_to_json(body: Column) -> Column:
    """Convert a Python dict repr to JSON. Booleans are neither dates nor amounts, so they become null like ``None``.

    Rows are extracted as raw text, so a string containing a serialized object would look like an actual object. Such
    strings are prefixed with a space to distinguish them.
    """
    return F.regexp_replace(
        _replace_unquoted_word(body, "True|False|None", "null"),
        _LEADING_BRACE_PATTERN,
        "$1 {",
    )


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``rows``, the raw entries of ``result.rows``, and a rejection ``reason`` if the body has no such array."""
    return with_strict_document(
        envelopes,
        _python_repr_to_json(F.col("body")),
        ENVELOPE_SCHEMA,
        _LENIENT_JSON_OPTIONS,
    ).selectExpr(
        *envelopes.columns,
        "document.result.rows AS rows",
        """CASE WHEN body IS NULL THEN 'no_body'
                WHEN document IS NULL THEN 'unreadable'
                WHEN document.result.rows IS NULL THEN 'no_result_rows' END AS reason""",
    )


def explode_result_objects(parsed: DataFrame) -> DataFrame:
    """Explode the results into one row per JSON object, with its ``fields`` as a string map in source order."""
    return (
        parsed.selectExpr(
            "envelope_id",
            "query_id",
            "fetched_at",
            "posexplode(rows) AS (row_pos, entry)",
        )
        .filter(F.col("entry").startswith("{"))
        .withColumn("fields", F.from_json("entry", "map<string, string>"))
        .drop("entry")
    )


def _find_first_field(key_substring: str) -> Column:
    return F.expr(
        f"get(filter(map_entries(fields), field -> contains(field.key, '{key_substring}')), 0)"
    )


def _extract_day_string() -> Column:
    when_clauses = " ".join(
        f"WHEN map_contains_key(fields, '{name}') THEN fields['{name}']"
        for name in DAY_FIELD_NAMES
    )
    return F.expr(f"CASE {when_clauses} END")


def result_rows(parsed: DataFrame) -> DataFrame:
    """Normalize each result object into a daily flow row with standard column names.

    The date is read from the first of ``DAY_FIELD_NAMES`` present in the object. Each amount comes from the first
    key, in source order, that contains "inflow" or "outflow".
    """
    raw_values = F.struct(
        _extract_day_string().alias("day"),
        _find_first_field("inflow")["value"].alias("inflow"),
        _find_first_field("outflow")["value"].alias("outflow"),
    )
    return (
        explode_result_objects(parsed)
        .withColumn("cells", evaluate_once(raw_values))
        .select(
            "envelope_id",
            F.col("row_pos").cast("bigint"),
            "query_id",
            "fetched_at",
            parse_day(F.col("cells.day")).alias("day"),
            parse_number(F.col("cells.inflow")).alias("eth_inflow"),
            parse_number(F.col("cells.outflow")).alias("eth_outflow"),
        )
        .withColumn("netflow_eth", F.expr("eth_inflow - eth_outflow"))
    )


def extract_extra_columns(envelopes: DataFrame) -> DataFrame:
    """Return the type and value of each result field unused by ``result_rows``. Duplicate keys keep their last value.

    Spark returns every value as a string, so JSON strings are prefixed with a sentinel before parsing to distinguish
    ``"7"`` from ``7``. The sentinel is stripped afterwards.
    """

    def strip_sentinel(column_name: str) -> Column:
        return F.replace(F.col(column_name), F.lit(SENTINEL))

    body = F.regexp_replace(
        F.regexp_replace("body", _HEX_ESCAPE_PATTERN, r"$1\\u00"),
        _STRING_PARTS_PATTERN,
        f"$1{SENTINEL}$2",
    )
    for word, replacement in (("True", "true"), ("False", "false"), ("None", "null")):
        body = _replace_unquoted_word(body, word, replacement)
    schema = f"struct<{SENTINEL}result: struct<{SENTINEL}rows: array<string>>>"
    used_keys = F.array_compact(
        F.array(
            F.expr(_DAY_KEY_SQL),
            _find_first_field("inflow")["key"],
            _find_first_field("outflow")["key"],
        )
    )
    deduplicated_fields_sql = "filter(marked, (field, i) -> NOT array_contains(slice(marked.key, i + 2, size(marked)), field.key))"
    value_type = F.col("value_type")
    return (
        with_strict_document(envelopes, body, schema, _LENIENT_JSON_OPTIONS)
        .selectExpr(
            "envelope_id",
            "query_id",
            f"posexplode(document.{SENTINEL}result.{SENTINEL}rows) AS (row_pos, entry)",
        )
        .filter(F.col("entry").startswith("{"))
        .withColumn(
            "fields",
            evaluate_once(F.from_json(strip_sentinel("entry"), "map<string, string>")),
        )
        .withColumn(
            "marked",
            evaluate_once(F.map_entries(F.from_json("entry", "map<string, string>"))),
        )
        .withColumns({"day": parse_day(_extract_day_string()), "used": used_keys})
        .selectExpr(
            "envelope_id",
            "bigint(row_pos) AS row_pos",
            "query_id",
            "day",
            "used",
            f"inline({deduplicated_fields_sql})",
        )
        .withColumns(
            {
                "column_name": strip_sentinel("key"),
                "value_type": F.expr(_VALUE_TYPE_SQL),
            }
        )
        .filter("NOT array_contains(used, column_name)")
        .select(
            *("envelope_id", "row_pos", "column_name", "query_id", "day", "value_type"),
            F.when(value_type.isin("string", "boolean"), strip_sentinel("value")).alias(
                "text_value"
            ),
            F.when(value_type == "number", parse_number(F.col("value"))).alias(
                "number_value"
            ),
            F.when(value_type.isin("array", "object"), strip_sentinel("value")).alias(
                "nested_json"
            ),
        )
    )


def get_rejected_envelopes(parsed: DataFrame) -> DataFrame:
    """Return the envelopes without a ``result.rows`` array, with their rejection reasons and raw bodies."""
    return parsed.filter("reason IS NOT NULL").drop("rows")
