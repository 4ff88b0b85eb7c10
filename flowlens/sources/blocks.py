"""Decode a node's responses to block requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.parsing import evaluate_once, parse_hex
from flowlens.sources.json_bodies import with_permissive_document

# Transactions make up most of the payload but are only counted, so the schema omits their fields.
RESPONSE_SCHEMA = (
    "struct<error: variant, "
    "result: struct<gasUsed: string, gasLimit: string, baseFeePerGas: variant, transactions: array<struct<>>>>"
)
BLOCK_FIELDS = ("gas_used", "gas_limit", "base_fee_wei", "tx_count")

_STRUCTURE_ERROR_SQL = """
    CASE WHEN document IS NULL THEN 'malformed'
         WHEN document.error IS NOT NULL THEN 'service_error'
         WHEN document.result IS NULL THEN 'no_result'
         WHEN document.result.gasUsed IS NULL OR document.result.gasLimit IS NULL THEN 'missing_field' END
"""
_HEX_ERROR_SQL = "if(block.gas_used IS NULL OR block.gas_limit IS NULL OR block.base_fee_wei IS NULL, 'bad_hex', NULL)"


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add ``BLOCK_FIELDS`` and a rejection ``reason`` (null if valid) to each response.

    Blocks before EIP-1559 have no base fee, so a missing fee defaults to 0. A fee that is present but can't be parsed
    makes the response invalid.
    """
    base_fee = F.col("document.result.baseFeePerGas")
    block = F.struct(
        parse_hex(F.col("document.result.gasUsed")).alias("gas_used"),
        parse_hex(F.col("document.result.gasLimit")).alias("gas_limit"),
        F.when(base_fee.isNull(), 0)
        .otherwise(parse_hex(base_fee.cast("string")))
        .alias("base_fee_wei"),
        F.expr("bigint(coalesce(array_size(document.result.transactions), 0))").alias(
            "tx_count"
        ),
        F.expr(_STRUCTURE_ERROR_SQL).alias("fault"),
    )
    return (
        with_permissive_document(responses, F.col("body"), RESPONSE_SCHEMA)
        .withColumn("block", evaluate_once(block))
        .selectExpr(
            *responses.columns,
            *(f"block.{name}" for name in BLOCK_FIELDS),
            f"coalesce(block.fault, {_HEX_ERROR_SQL}) AS reason",
        )
    )


def get_valid_responses(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded responses, without their bodies."""
    return decoded.filter("reason IS NULL").drop("body", "reason")


def get_rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return the invalid responses, with their rejection reasons and raw bodies."""
    return decoded.filter("reason IS NOT NULL").drop(*BLOCK_FIELDS)
