"""Tests for JSON record validation. The malformed payloads are synthetic."""

import pytest

from gridloom.operators.records import validate_records
from gridloom.operators.requests import ENGINE_KEY, ENGINE_ROUTES
from tests.helpers import assert_rows, create_df


def validate_cases(spark, cases, route_key=ENGINE_KEY, routes=ENGINE_ROUTES):
    return validate_records(
        create_df(spark, "payload string", [case[:1] for case in cases]),
        "payload",
        route_key,
        routes,
    )


def test_statuses_and_defaults(spark):
    cases = [
        ('{"engine":"mpi","tamanho":2}', "ok", 2, 10),
        ('{"engine":"spark","tamanho":3,"geracoes":1}', "ok", 3, 1),
        ('{"engine":"spark"}', "ok", 8, 1),
        ('{"engine":"mpi","tamanho":null}', "ok", None, 10),
        ('{"note":"' + "x" * 100_000 + '","engine":"mpi","geracoes":-0}', "ok", 10, 0),
        ('{"engine":"mpi","tamanho":"7"}', "bad_field", None, None),
        ('{"engine":"mpi","tamanho":2.5}', "bad_field", None, None),
        ('{"engine":"MPI"}', "unknown_route", None, None),
        ("{}", "unknown_route", None, None),
        ("[1]", "not_object", None, None),
        ("null", "not_object", None, None),
        ("{'engine':'mpi'}", "invalid_json", None, None),
        ('{"engine":', "invalid_json", None, None),
        ('{"engine":"mpi","note":"raw\ttab"}', "invalid_json", None, None),
        ("", "empty", None, None),
    ]
    assert_rows(
        validate_cases(spark, cases).select("payload", "status", "tamanho", "geracoes"),
        cases,
    )


def test_parser_dependent_json_follows_spark_semantics(spark):
    cases = [
        ('{"engine":"mpi","engine":"mpi"}', "invalid_json"),
        ('{"engine":"mpi","x":NaN}', "invalid_json"),
        ('{"engine":"mpi"} trailing', "ok"),
        ("[" * 5000 + "]" * 5000, "invalid_json"),
    ]
    assert_rows(validate_cases(spark, cases).select("payload", "status"), cases)


def test_custom_routes(spark):
    sale_fields = {"price": ("double", 0), "gift": ("boolean", False)}
    routes = {"sale": sale_fields, "note": {"text": ("string", "-")}, "ping": {}}
    cases = [
        ('{"kind.of":"sale","price":3}', "sale", "ok", None, 3.0, False, None),
        (
            '{"kind.of":"sale","gift":true,"text":7}',
            "sale",
            "ok",
            None,
            0.0,
            True,
            None,
        ),
        (
            '{"kind.of":"sale","price":"3","gift":1}',
            "sale",
            "bad_field",
            "gift,price",
            None,
            None,
            None,
        ),
        ('{"kind.of":"note"}', "note", "ok", None, None, None, "-"),
        ('{"kind.of":"note","text":null}', "note", "ok", None, None, None, None),
        ('{"kind.of":"ping"}', "ping", "ok", None, None, None, None),
    ]
    assert_rows(validate_cases(spark, cases, "kind.of", routes), cases)


@pytest.mark.parametrize(
    "routes",
    [
        {},
        {"rejected": {}},
        {"a": {"n": ("decimal", 1)}},
        {"a": {"n": ("long", 1)}, "b": {"n": ("string", "")}},
        {"a": {"n": ("long", 1), "N": ("long", 1)}},
        {"a": {"status": ("long", 1)}},
        {"a": {"Payload": ("long", 1)}},
    ],
)
def test_rejects_invalid_routes(spark, routes):
    with pytest.raises(ValueError):
        validate_cases(spark, [], routes=routes)
