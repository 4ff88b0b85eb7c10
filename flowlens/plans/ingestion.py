"""Ingest raw data into typed tables. Invalid records are quarantined with a reason and do not fail the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.cleaning import with_netflow
from flowlens.operators.joins import skew_join
from flowlens.operators.network import read_blocks
from flowlens.plans.archive import ARCHIVE_DIR, archive_payloads, to_archive_payloads
from flowlens.plans.feeds import FLOW_SCHEMA
from flowlens.plans.settings import REJECTED_DIR
from flowlens.session import run_concurrently
from flowlens.sources.blocks import decode_responses, get_rejected_responses
from flowlens.sources.csv_files import read_csv, write_csv
from flowlens.sources.envelopes import (
    extract_extra_columns,
    parse_envelopes,
    get_rejected_envelopes,
    result_rows,
)
from flowlens.sources.flow_files import parse_file_lines
from flowlens.sources.json_bodies import nullify_valid_bodies
from flowlens.sources.scratch import ScratchTable, new_scratch_path
from flowlens.sources.tables import (
    read_saved_files,
    read_repartitioned,
    overwrite_table,
)

RESULT_SCHEMA = f"envelope_id bigint, row_pos bigint, query_id bigint, {FLOW_SCHEMA}"
SAVED_FLOWS_CSV = "saved_flows"


def flow_results_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive saved query results, export their rows to CSV as daily flows, and read the export back."""
    output_dir = output_dir or new_scratch_path(spark, "results")
    export_path = f"{output_dir}/result_rows"
    envelopes = read_repartitioned(spark, data_dir, "result_envelopes")
    archive_payloads(
        to_archive_payloads(envelopes, "results"), f"{output_dir}/{ARCHIVE_DIR}"
    )
    with ScratchTable(nullify_valid_bodies(parse_envelopes(envelopes))) as parsed:
        run_concurrently(
            spark,
            lambda: write_csv(
                result_rows(parsed.frame).drop("fetched_at"), export_path
            ),
            lambda: overwrite_table(
                get_rejected_envelopes(parsed.frame),
                f"{output_dir}/{REJECTED_DIR}/result_envelopes",
            ),
        )
    return read_csv(spark, export_path, RESULT_SCHEMA)


def flow_result_extra_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all saved query result columns except day, inflow and outflow to a separate table, and return it."""
    extra_columns_df = extract_extra_columns(
        read_repartitioned(spark, data_dir, "result_envelopes")
    )
    return overwrite_table(
        extra_columns_df,
        f"{output_dir or new_scratch_path(spark, 'results')}/result_extra_columns",
    )


def load_saved_responses(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Export a saved query result, or a directory of them, to a flow CSV and return a summary of it per source file.

    IDs are parsed from file names of the form ``<query_id>_<envelope_id>.json`` and are null for other names. The paths
    of rejected files are also written under ``rejected``. Spark skips zero-byte files.
    """
    query_id, envelope_id = (
        F.regexp_extract("source_path", r"/(-?\d+)_(-?\d+)\.json$", group).try_cast(
            "bigint"
        )
        for group in (1, 2)
    )
    export_path = f"{output_dir}/{SAVED_FLOWS_CSV}"
    raw_df = read_saved_files(
        spark, path, "result_envelopes", query_id=query_id, envelope_id=envelope_id
    )
    files = ScratchTable(
        parse_envelopes(raw_df.withColumn("file_bytes", F.octet_length("body"))).drop(
            "body"
        )
    ).frame
    flows = result_rows(files.withColumn("envelope_id", F.col("source_path")))
    run_concurrently(
        spark,
        lambda: write_csv(
            flows.withColumnRenamed("envelope_id", "source_path").drop(
                "query_id", "fetched_at"
            ),
            export_path,
        ),
        lambda: write_csv(
            get_rejected_envelopes(files).select("source_path", "reason"),
            f"{output_dir}/{REJECTED_DIR}/files",
        ),
    )
    # No exported field contains a newline, so the CSV is splittable.
    exported_df = read_csv(
        spark, export_path, f"source_path string, {FLOW_SCHEMA}", single_line=True
    )
    totals = exported_df.groupBy("source_path").agg(
        F.count("*").alias("csv_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        *(F.sum(name).alias(name) for name in ("eth_inflow", "eth_outflow")),
    )
    return files.join(totals, "source_path", "left").select(
        *("source_path", "envelope_id", "query_id"),
        F.col("file_bytes").cast("bigint"),
        F.expr("if(reason IS NULL, 'loaded', 'rejected') AS status"),
        F.zeroifnull("csv_rows").alias("csv_rows"),
        *("first_day", "last_day", "eth_inflow", "eth_outflow"),
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return one row per input file with its line and day counts, date range and validation result."""
    return (
        lines.groupBy("file_id", "file_fault")
        .agg(
            F.expr("count(line_no) AS data_lines"),
            F.expr("count(day) AS usable_lines"),
            F.expr("bigint(size(collect_set(day))) AS distinct_days"),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
        )
        .selectExpr(
            "file_id",
            "coalesce(file_fault, if(usable_lines = 0, 'no_valid_days', 'ok')) AS verdict",
            "* EXCEPT (file_id, file_fault)",
        )
    )


def flow_files_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each flow file independently, without loading it."""
    return validate_files(
        parse_file_lines(read_repartitioned(spark, data_dir, "flow_files"))
    )


def flow_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lines with a valid day from all flow files into one typed table, and return it."""
    output_dir = output_dir or new_scratch_path(spark, "files")
    with ScratchTable(
        parse_file_lines(read_repartitioned(spark, data_dir, "flow_files"))
    ) as lines:
        valid_lines = with_netflow(
            lines.frame.filter("day IS NOT NULL").drop("file_fault", "line")
        )
        rejected_lines = lines.frame.filter(
            "line_no IS NOT NULL AND day IS NULL"
        ).selectExpr(
            "file_id",
            "line_no",
            "coalesce(file_fault, 'invalid_day') AS reason",
            "line",
        )
        rejected_files = (
            validate_files(lines.frame)
            .filter("verdict != 'ok'")
            .selectExpr("file_id", "verdict AS reason")
        )
        loaded_df, _, _ = run_concurrently(
            spark,
            lambda: overwrite_table(valid_lines, f"{output_dir}/file_flows"),
            lambda: overwrite_table(
                rejected_lines, f"{output_dir}/{REJECTED_DIR}/flow_lines"
            ),
            lambda: overwrite_table(
                rejected_files, f"{output_dir}/{REJECTED_DIR}/flow_files"
            ),
        )
    return loaded_df


def blocks_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per block, decoded from its latest valid response, and return the table."""
    return overwrite_table(
        read_blocks(spark, data_dir),
        f"{output_dir or new_scratch_path(spark, 'blocks')}/blocks",
    )


def block_response_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid block responses, write the list of blocks to refetch, and return the rejection reasons."""
    output_dir = output_dir or new_scratch_path(spark, "blocks")
    responses = decode_responses(read_repartitioned(spark, data_dir, "block_responses"))
    with ScratchTable(nullify_valid_bodies(responses)) as decoded:
        attempts = decoded.frame.groupBy("block_number").agg(
            F.expr("count(*) AS attempts"),
            F.expr("max(fetched_at) AS last_attempt"),
            F.expr("count(reason) AS failed"),
        )
        rejected_df, refetch_df = run_concurrently(
            spark,
            lambda: overwrite_table(
                get_rejected_responses(decoded.frame),
                f"{output_dir}/{REJECTED_DIR}/block_responses",
            ),
            lambda: overwrite_table(
                attempts.filter("failed = attempts").drop("failed"),
                f"{output_dir}/blocks_to_fetch",
            ),
        )
    return skew_join(
        rejected_df, refetch_df.select("block_number", "attempts"), ["block_number"]
    ).selectExpr(
        "response_id", "block_number", "reason", "attempts IS NULL AS recovered"
    )
