"""Parse engine replies into typed results, console output and errors. Rows sharing a ``reply_id`` are duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.json_values import (
    is_json_object,
    get_json_field,
    parse_json_once,
    get_typed_json_field,
)
from gridloom.functions.times import SECOND_US, micros_between
from gridloom.operators.joins import join_on
from gridloom.operators.ordered import exact_medians
from gridloom.operators.requests import (
    ENGINE_KEY,
    ENGINE_ROUTES,
    first_and_last_seen,
    with_engine,
)

# The sparse engine's result schema: column name -> (JSON key, type).
RESULT_ENGINE = "spark"
RESULT_FIELDS = {
    "side": ("tamanho_tabuleiro", "long"),
    "generations": ("numero_geracoes", "long"),
    "live_cells": ("celulas_vivas", "long"),
    "correct": ("correto", "boolean"),
    "init_s": ("init_time_s", "double"),
    "comp_s": ("comp_time_s", "double"),
    "finish_s": ("finish_time_s", "double"),
    "total_s": ("total_time_s", "double"),
}
# Maps each result parameter to its JSON key in the request.
REQUEST_PARAM_KEYS = {"side": "tamanho", "generations": "geracoes"}
TOTAL_TOLERANCE_S = 0.001

# The dense engine's console output: a verdict line and a timing line per board size.
VERDICT_CORRECT = "**RESULTADO CORRETO**"
VERDICT_WRONG = "**RESULTADO ERRADO**"
VERDICT_PREFIX = "**RESULTADO"
TIMING_PREFIX = "tam="
SECONDS_PATTERN = r"([0-9]+\.[0-9]+)"
TIMING_LINE_PATTERN = rf"\Atam=([0-9]{{1,18}}); tempos: init={SECONDS_PATTERN}, comp={SECONDS_PATTERN}, fim={SECONDS_PATTERN}, tot={SECONDS_PATTERN} *\z"
TIMING_COLS = ("init_s", "comp_s", "finish_s", "total_s")


def with_parsed_body(replies: DataFrame) -> DataFrame:
    """Add the ``parsed`` body and a ``readable`` flag indicating whether it is a JSON object."""
    parsed = replies.withColumn("parsed", parse_json_once(F.col("body")))
    return parsed.withColumn("readable", is_json_object(F.col("body"), F.col("parsed")))


def reply_outcome() -> Column:
    """Classify a reply as ``unreadable``, ``error`` or ``ok``. Requires the columns from :func:`with_parsed_body`."""
    has_error = get_json_field(F.col("parsed"), "error").isNotNull()
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(has_error, "error")
        .otherwise("ok")
    )


def get_unparseable_replies(replies: DataFrame) -> DataFrame:
    """Return the distinct replies whose body is not a JSON object."""
    return (
        with_parsed_body(replies)
        .filter("NOT readable")
        .select(*replies.columns)
        .distinct()
    )


def engine_results(replies: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse sparse engine results into typed columns with a ``status`` of ``incomplete``, ``inconsistent`` or ``ok``."""
    parsed = F.col("parsed")
    fields = [
        get_typed_json_field(parsed, key, data_type).alias(name)
        for name, (key, data_type) in RESULT_FIELDS.items()
    ]
    status = (
        F.when(F.greatest(*map(F.isnull, RESULT_FIELDS)), "incomplete")
        .when(
            F.expr("abs(total_s - (init_s + comp_s + finish_s))") > TOTAL_TOLERANCE_S,
            "inconsistent",
        )
        .otherwise("ok")
    )
    return (
        _filter_engine_results(replies)
        .select("reply_id", "record_id", *carry, *fields)
        .distinct()
        .withColumn("status", status)
    )


def explode_output_lines(replies: DataFrame) -> DataFrame:
    """Return ``(reply_id, line_no, record_id, line)`` per line of the dense engine's output, deduplicated by reply."""
    parsed = F.col("parsed")
    messages = (
        with_parsed_body(replies)
        .filter(get_typed_json_field(parsed, "status", "string") == "ok")
        .select(
            "reply_id",
            "record_id",
            get_typed_json_field(parsed, "message", "string").alias("message"),
        )
        .dropDuplicates(["reply_id"])
    )
    lines = messages.select(
        "reply_id",
        "record_id",
        F.posexplode(F.split("message", "\n")).alias("index", "line"),
    )
    return lines.select(
        "reply_id",
        (F.col("index") + 1).cast("long").alias("line_no"),
        "record_id",
        "line",
    )


def parse_sweep_timings(lines: DataFrame) -> DataFrame:
    """Parse the board size and four timings from each timing line, and attach the preceding verdict.

    A verdict applies only to the first timing line that follows it.
    """
    line = F.col("line")
    prev_line = F.lag(line).over(Window.partitionBy("reply_id").orderBy("line_no"))
    return (
        lines.filter(line.startswith(VERDICT_PREFIX) | line.startswith(TIMING_PREFIX))
        .withColumn(
            "correct",
            F.when(prev_line == VERDICT_CORRECT, True).when(
                prev_line == VERDICT_WRONG, False
            ),
        )
        .filter(line.rlike(TIMING_LINE_PATTERN))
        .withColumn(
            "numbers",
            F.split(F.regexp_replace(line, TIMING_LINE_PATTERN, "$1 $2 $3 $4 $5"), " "),
        )
        .select(
            "reply_id",
            "line_no",
            "record_id",
            F.col("numbers")[0].cast("long").alias("side"),
            "correct",
            *(
                F.col("numbers")[k].cast("double").alias(name)
                for k, name in enumerate(TIMING_COLS, start=1)
            ),
        )
    )


def sweep_throughput(timings: DataFrame) -> DataFrame:
    """Return ``(side, n_timings, median_comp_s, updates_per_s)`` over the timings with a correct verdict.

    A sweep runs ``4 * (side - 3)`` generations on each board, and each generation updates every position.
    """
    medians = exact_medians(timings.filter("correct AND side > 3"), ["side"], "comp_s")
    updates_per_s = "try_divide(4 * (side - 3) * pow(side, 2), median) AS updates_per_s"
    return medians.selectExpr(
        "side", "n_rows AS n_timings", "median AS median_comp_s", updates_per_s
    )


def stray_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that match neither the verdict nor the timing format."""
    return lines.filter(
        ~F.col("line").isin("", VERDICT_CORRECT, VERDICT_WRONG)
        & ~F.col("line").rlike(TIMING_LINE_PATTERN)
    )


def summarize_errors(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate error replies into ``(engine, error, cause, n_replies, first_seen, last_seen)``.

    The cause is the first line of ``details``, ``details.stderr`` or ``stderr``, with every number replaced by ``#``.
    """
    parsed = F.col("parsed")
    details = F.coalesce(
        get_typed_json_field(parsed, "details", "string"),
        get_typed_json_field(get_json_field(parsed, "details"), "stderr", "string"),
        get_typed_json_field(parsed, "stderr", "string"),
    )
    cause = F.regexp_replace(F.substring_index(details, "\n", 1), "[0-9]+", "#")
    failures = (
        with_parsed_body(replies)
        .withColumns(
            {"error": get_typed_json_field(parsed, "error", "string"), "cause": cause}
        )
        .filter("error IS NOT NULL")
        .select("reply_id", "record_id", "sent_at", "error", "cause")
        .distinct()
    )
    engines = with_engine(requests).select("record_id", "engine").distinct()
    return (
        join_on(failures, engines, ["record_id"], how="left")
        .groupBy("engine", "error", "cause")
        .agg(F.count("*").alias("n_replies"), *first_and_last_seen("sent_at"))
    )


def find_ignored_parameters(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the sparse engine's results whose board size or generation count differs from the request."""
    parsed = F.col("parsed")

    def get_requested_value(key: str) -> Column:
        data_type, default = ENGINE_ROUTES[RESULT_ENGINE][key]
        return F.when(get_json_field(parsed, key).isNull(), default).otherwise(
            get_typed_json_field(parsed, key, data_type)
        )

    requested_cols = {
        f"asked_{name}": get_requested_value(key)
        for name, key in REQUEST_PARAM_KEYS.items()
    }
    actual_cols = {
        f"ran_{name}": get_typed_json_field(parsed, *RESULT_FIELDS[name])
        for name in REQUEST_PARAM_KEYS
    }
    request_params = with_engine(requests).filter(F.col("engine") == RESULT_ENGINE)
    request_params = request_params.withColumns(requested_cols).select(
        "record_id", *requested_cols
    )
    results = (
        _filter_engine_results(replies.filter("record_id IS NOT NULL"))
        .withColumns(actual_cols)
        .select("reply_id", "record_id", *actual_cols)
    )
    return (
        join_on(results.distinct(), request_params.distinct(), ["record_id"])
        .filter(
            " OR ".join(f"asked_{name} != ran_{name}" for name in REQUEST_PARAM_KEYS)
        )
        .select("reply_id", "record_id", *requested_cols, *actual_cols)
    )


def gateway_overhead(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return ``(gateway, request_date, n_replies, median_overhead_s)`` over the sparse engine's ``ok`` results.

    Overhead is the request-to-reply latency minus the total time reported by the engine.
    """
    results = engine_results(
        replies.filter("record_id IS NOT NULL"), carry=["sent_at"]
    ).filter("status = 'ok'")
    joined = join_on(
        results,
        requests.select("record_id", "gateway", "received_at").distinct(),
        ["record_id"],
    )
    overhead = micros_between(
        F.col("received_at"), F.col("sent_at")
    ) / SECOND_US - F.col("total_s")
    overheads = joined.select(
        "gateway",
        F.expr("date(received_at) AS request_date"),
        overhead.alias("overhead_s"),
    )
    medians = exact_medians(overheads, ["gateway", "request_date"], "overhead_s")
    return medians.withColumnsRenamed(
        {"n_rows": "n_replies", "median": "median_overhead_s"}
    )


def _filter_engine_results(replies: DataFrame) -> DataFrame:
    return with_parsed_body(replies).filter(
        get_typed_json_field(F.col("parsed"), ENGINE_KEY, "string") == RESULT_ENGINE
    )
