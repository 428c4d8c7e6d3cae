"""Queries over gateway requests and engine replies."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.times import HOUR_US, SECOND_US
from gridloom.jobs import intake, ledger, reports, results
from gridloom.operators import records, replies, requests, timing, traffic
from gridloom.plans.inputs import BACKFILL_LOADS, paths
from gridloom.sources.scratch import create_scratch_dir
from gridloom.sources.tables import read_table

ROUTED_COLUMNS = (
    "record_id",
    "dest",
    "status",
    "tamanho",
    "geracoes",
    "powmin",
    "powmax",
)


def validate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each raw request and return its route, validation status and invalid fields."""
    raw_requests = _read_requests(spark, sf_dir)
    validated = records.validate_records(
        raw_requests, "payload", requests.ENGINE_KEY, requests.ENGINE_ROUTES
    )
    return validated.select("record_id", "route", "status", "bad_fields")


def route_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each raw request to its engine's directory with defaults applied, or to the rejected output."""
    routed = intake.route_requests(
        spark, *paths(sf_dir, "requests"), create_scratch_dir(spark, "routed")
    )
    return routed.select(*ROUTED_COLUMNS)


def request_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the ledger and return each request's engine, first reply, duration and outcome."""
    output_dir = create_scratch_dir(spark, "ledger")
    return ledger.update_ledger(
        spark, *paths(sf_dir, "requests", "replies"), output_dir, BACKFILL_LOADS
    )


def engine_results_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the sparse engine's results into a typed table, flagging incomplete or inconsistent rows."""
    return results.load_engine_results(
        spark, *paths(sf_dir, "replies"), create_scratch_dir(spark, "engine-results")
    )


def sweep_output_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the dense engine's text output into a table with a correctness flag and four timings per board size."""
    return results.load_sweep_output(
        spark, *paths(sf_dir, "replies"), create_scratch_dir(spark, "sweep-output")
    )


def sweep_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dense engine's median compute time and cell updates per second for each board size."""
    return replies.sweep_throughput(
        replies.parse_sweep_timings(
            replies.explode_output_lines(_read_replies(spark, sf_dir))
        )
    )


def gateway_overhead(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute median request latency excluding the sparse engine's run time, per gateway and date."""
    return replies.gateway_overhead(
        _read_requests(spark, sf_dir), _read_replies(spark, sf_dir)
    )


def engine_error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize errors by engine, message and cause."""
    return replies.summarize_errors(
        _read_replies(spark, sf_dir), _read_requests(spark, sf_dir)
    )


def ignored_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find results whose side length or generation count differs from the requested value."""
    return replies.find_ignored_parameters(
        _read_requests(spark, sf_dir), _read_replies(spark, sf_dir)
    )


def latency_heatmap_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find latency outliers relative to requests for the same gateway and engine in nearby time buckets."""
    return requests.find_latency_outliers(
        _read_requests(spark, sf_dir), slot_us=6 * HOUR_US, min_neighbors=2
    )


def client_fault_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's rejection counts by reason and longest streak of consecutive rejections."""
    return requests.summarize_client_rejections(_read_requests(spark, sf_dir))


def payload_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile top-level payload keys and their types, with first-seen and last-seen timestamps."""
    return requests.profile_payload_keys(_read_requests(spark, sf_dir))


def request_retries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link each request to its first attempt. A retry repeats the same client and payload within five minutes."""
    return requests.link_retries(_read_requests(spark, sf_dir), gap_us=300 * SECOND_US)


def active_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count a gateway's concurrent connections at the time each connection was accepted."""
    connections = (
        _read_requests(spark, sf_dir)
        .select("record_id", "gateway", "received_at", "closed_at")
        .distinct()
    )
    return timing.with_active_count(
        connections, ["gateway"], "record_id", "received_at", "closed_at"
    )


def approx_latency_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 connection duration per engine and date."""
    return traffic.latency_quantiles(
        _read_requests(spark, sf_dir), {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    )


def approx_weekly_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct client counts per gateway from stored daily sketches."""
    output_dir = create_scratch_dir(spark, "client-sketches")
    sketches = reports.write_client_sketches(
        spark, *paths(sf_dir, "requests"), output_dir
    )
    return traffic.rolling_distinct_clients(sketches, n_days=7).withColumnRenamed(
        "span_clients", "week_clients"
    )


def frequent_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payloads that account for at least 0.15% of traffic, as candidates for result caching."""
    frequent = traffic.find_frequent_values(
        _read_requests(spark, sf_dir), "payload", share=0.0015
    )
    return frequent.withColumnRenamed("n_rows", "approx_rows")


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "requests")


def _read_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "replies")
