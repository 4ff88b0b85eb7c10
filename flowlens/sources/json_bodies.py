"""Parse response bodies that must be exactly one JSON document.

Spark's JSON readers ignore trailing content after the first value, and ``from_json`` returns partial results for
malformed documents. Each body is therefore parsed as the first element of a two-element array. The second is a sentinel
that no body can contain, so it appears at that position only if the body is a single, complete document.
"""

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from flowlens.functions.parsing import evaluate_once

SENTINEL = f"s{uuid.uuid4().hex[:15]}"


class _Sentinel(NamedTuple):
    """A ``json`` value of SQL type ``schema``, and a SQL ``path`` template that extracts the sentinel from ``{}``."""

    schema: str
    json: str
    path: str


def _build_sentinel(data_type: DataType) -> _Sentinel:
    """Build a sentinel that can share an array with documents of ``data_type``."""
    if isinstance(data_type, ArrayType):
        inner = _build_sentinel(data_type.elementType)
        return _Sentinel(
            f"array<{inner.schema}>", f"[{inner.json}]", inner.path.format("get({}, 0)")
        )
    if isinstance(data_type, StructType):
        return _Sentinel(
            StructType([*data_type]).add(SENTINEL, "string").simpleString(),
            f'{{"{SENTINEL}":"{SENTINEL}"}}',
            f"{{}}.{SENTINEL}",
        )
    return _Sentinel("string", f'"{SENTINEL}"', "{}")


def _wrap_body(body: Column, sentinel: _Sentinel) -> Column:
    return F.concat(F.lit(f'{{"{SENTINEL}":['), body, F.lit(f",{sentinel.json}]}}"))


def _build_wrapper_schema(sentinel: _Sentinel) -> str:
    return f"struct<{SENTINEL}: array<{sentinel.schema}>, damage: string>"


def _unwrap_document(df: DataFrame, wrapper: Column, sentinel: _Sentinel) -> DataFrame:
    entries_sql = f"document.{SENTINEL}"
    is_valid_sql = f"document.damage IS NULL AND {sentinel.path.format(f'get({entries_sql}, 1)')} = '{SENTINEL}'"
    parsed_df = df.withColumn("document", evaluate_once(wrapper))
    return parsed_df.withColumn(
        "document", F.expr(f"CASE WHEN {is_valid_sql} THEN get({entries_sql}, 0) END")
    )


def with_strict_document(
    df: DataFrame, body: Column, schema: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse ``body`` into a ``document`` column, which is null unless the entire body matches ``schema``."""
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "damage",
    }
    sentinel = _build_sentinel(DataType.fromDDL(schema))
    return _unwrap_document(
        df,
        F.from_json(
            _wrap_body(body, sentinel),
            _build_wrapper_schema(sentinel),
            {**strict_options, **(options or {})},
        ),
        sentinel,
    )


def with_permissive_document(df: DataFrame, body: Column, schema: str) -> DataFrame:
    """Parse ``body`` into a ``document`` column, nulling only the values whose type doesn't match ``schema``.

    Most bodies match the schema and are parsed in one pass that skips undeclared fields. Only the rest are parsed in
    full, to distinguish malformed JSON from a schema mismatch. A field declared as ``variant`` is null when its key is
    absent, but not when its value is a JSON null.
    """
    strict_df = with_strict_document(df, body, schema).withColumnRenamed(
        "document", "fitted"
    )
    sentinel = _build_sentinel(DataType.fromDDL(schema))
    fallback_variant = F.try_parse_json(
        _wrap_body(F.when(F.col("fitted").isNull(), body), sentinel)
    )
    reparsed_df = _unwrap_document(
        strict_df,
        F.try_variant_get(fallback_variant, "$", _build_wrapper_schema(sentinel)),
        sentinel,
    )
    return reparsed_df.withColumn("document", F.coalesce("fitted", "document")).drop(
        "fitted"
    )


def nullify_valid_bodies(parsed_df: DataFrame) -> DataFrame:
    """Set ``body`` to null on rows with no rejection ``reason``, since only rejected rows still need it."""
    return parsed_df.withColumn("body", F.expr("if(reason IS NULL, NULL, body)"))
