"""Validate and route JSON records in batch or streaming DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.json_values import (
    VARIANT_TYPES,
    has_json_type,
    is_json_object,
    get_json_field,
    parse_json_once,
    get_typed_json_field,
)
from gridloom.sources.exported import export_parquet

REJECTED = "rejected"
ADDED_COLUMNS = ("parsed", "route", "status", "bad_fields", "dest")

# Maps route -> field name -> (type, default). The type is long, double, string or boolean.
Routes = Mapping[str, Mapping[str, tuple[str, object]]]


def classify_records(
    records: DataFrame, payload_col: str, route_key: str, routes: Iterable[str]
) -> DataFrame:
    """Add the ``parsed`` payload, its ``route`` (null if unknown) and a ``status``, without validating fields.

    The status is the first match among ``empty``, ``invalid_json``, ``not_object``, ``unknown_route`` and ``ok``.
    """
    raw_payload = F.col(payload_col)
    parsed = F.col("parsed")
    requested_route = get_typed_json_field(parsed, route_key, "string")
    status = (
        F.when(raw_payload.isNull() | (raw_payload == ""), "empty")
        .when(parsed.isNull(), "invalid_json")
        .when(~is_json_object(raw_payload, parsed), "not_object")
        .when(F.col("route").isNull(), "unknown_route")
        .otherwise("ok")
    )
    return (
        records.withColumn("parsed", parse_json_once(raw_payload))
        .withColumn("route", requested_route)
        .withColumn("route", F.when(F.col("route").isin(list(routes)), F.col("route")))
        .withColumn("status", status)
    )


def validate_records(
    records: DataFrame, payload_col: str, route_key: str, routes: Routes
) -> DataFrame:
    """Add ``route``, ``status``, ``bad_fields`` and one column per field. No records are dropped.

    Extends :func:`classify_records` with the ``bad_field`` status, set when a field of the record's route has the wrong
    JSON type. Defaults apply only to missing keys; an explicit null stays null. A field is null unless it belongs to
    the record's route and the status is ``ok``.
    """
    field_types = _resolve_field_types(routes, records.columns)
    route, parsed = F.col("route"), F.col("parsed")

    def has_type_mismatch(name: str) -> Column:
        value = F.col(name)
        return (
            _route_has_field(routes, name)
            & ~F.is_variant_null(value)
            & ~has_json_type(value, field_types[name])
        )

    def resolve_field_value(name: str) -> Column:
        defaults = [
            F.when(route == key, F.lit(fields[name][1]))
            for key, fields in routes.items()
            if name in fields
        ]
        default = F.coalesce(*defaults).cast(field_types[name])
        cast_value = F.col(name).try_cast(field_types[name])
        value = F.when(F.col(name).isNull(), default).otherwise(cast_value)
        return F.when((F.col("status") == "ok") & _route_has_field(routes, name), value)

    return (
        classify_records(records, payload_col, route_key, routes)
        .withColumns(
            {
                "bad_fields": F.lit(None),
                **{name: get_json_field(parsed, name) for name in field_types},
            }
        )
        .withColumn(
            "bad_fields",
            F.concat_ws(
                ",",
                *(
                    F.when(has_type_mismatch(name), name)
                    for name in sorted(field_types)
                ),
            ),
        )
        .withColumn(
            "bad_fields", F.when(F.col("bad_fields") != "", F.col("bad_fields"))
        )
        .withColumn(
            "status",
            F.when(F.col("bad_fields").isNotNull(), "bad_field").otherwise(
                F.col("status")
            ),
        )
        .withColumns({name: resolve_field_value(name) for name in field_types})
        .drop("parsed")
    )


def with_destination(validated: DataFrame, payload_col: str) -> DataFrame:
    """Add ``dest``: the route of a valid record, else ``rejected``. Only rejected records keep their raw payload."""
    is_valid = F.col("status") == "ok"
    dest = F.when(is_valid, F.col("route")).otherwise(REJECTED)
    return validated.withColumns(
        {"dest": dest, payload_col: F.when(~is_valid, F.col(payload_col))}
    )


def route_records(
    validated: DataFrame, path: str, payload_col: str = "payload"
) -> DataFrame:
    """Write validated records as plain Parquet partitioned by ``dest``, without a shuffle, and read them back.

    Reruns append only records missing from the output; see :func:`~gridloom.sources.exported.export_idempotent`.
    """
    return export_parquet(
        with_destination(validated, payload_col), path, partition_by="dest"
    )


def _route_has_field(routes: Routes, field: str) -> Column:
    return F.col("route").isin(
        [name for name, fields in routes.items() if field in fields]
    )


def _resolve_field_types(
    routes: Routes, existing_cols: Iterable[str]
) -> dict[str, str]:
    """Validate the route definitions and return the type of each field."""
    if not routes or REJECTED in routes or "" in routes:
        raise ValueError(
            f"routes must be given, and none may be unnamed or named {REJECTED!r}"
        )
    field_types: dict[str, str] = {}
    for fields in routes.values():
        for name, (data_type, _) in fields.items():
            if (
                data_type not in VARIANT_TYPES
                or field_types.setdefault(name, data_type) != data_type
            ):
                raise ValueError(
                    f"field {name!r} needs the same one of the types {list(VARIANT_TYPES)} on all routes"
                )
    columns = [name.lower() for name in (*existing_cols, *ADDED_COLUMNS, *field_types)]
    for name in field_types:
        if columns.count(name.lower()) > 1 or not name.isidentifier():
            raise ValueError(f"field {name!r} can't be the name of a new column")
    return field_types
