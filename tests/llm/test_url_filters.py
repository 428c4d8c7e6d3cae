import random
from itertools import product

from gridloom.llm.url_filters import (
    ACTIONS,
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from tests.helpers import assert_rows, at, get_executed_plan, create_df
from tests.llm.corpus import assert_columns_unchanged, with_clashing_columns

# All hosts and blocklists in this module are synthetic test data.
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
SECONDS_PER_DAY = 86_400


def expected_block_status(host, path, fetched_at, entries):
    """Replay the entry log up to ``fetched_at`` and return (blocked, number of active matching entries)."""
    state = {}
    for list_name, pattern, action, effective_at, expires_at in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 1e9)
    ):
        if effective_at <= fetched_at:
            state[list_name, pattern] = (
                action if expires_at is None or fetched_at < expires_at else "remove"
            )
    active = []
    for (_, pattern), action in state.items():
        domain, *segments = pattern.split("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and path.split("/")[: len(segments)] == segments
        ):
            active.append((len(domain), len(segments), action == "allow"))
    return bool(active) and not max(active)[2], len(active)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "A.example.", "block", at(0), None),
        ("spam", "*.a.example", "block", at(0), None),
        ("spam", "a.example", "remove", at(5 * SECONDS_PER_DAY), None),
        (
            "spam",
            "https://a.example/",
            "block",
            at(7 * SECONDS_PER_DAY),
            at(8 * SECONDS_PER_DAY),
        ),
        ("spam", "a.example", "remove", at(9 * SECONDS_PER_DAY), None),
        ("spam", "a.example", "allow", at(9 * SECONDS_PER_DAY), None),
        (None, "a.example/x/", "block", at(1), None),
        ("spam", "expired.example", "block", at(5), at(5)),
        *[("spam", pattern, "block", at(0), None) for pattern in (None, "", "/path")],
        *[("spam", "a.example", action, at(1), None) for action in (None, "ban")],
        ("spam", "a.example", "remove", None, None),
    ]
    expected = [
        ("spam", "a.example", "block", at(0), at(5 * SECONDS_PER_DAY)),
        (
            "spam",
            "a.example",
            "block",
            at(7 * SECONDS_PER_DAY),
            at(8 * SECONDS_PER_DAY),
        ),
        ("spam", "a.example", "allow", at(9 * SECONDS_PER_DAY), None),
        (None, "a.example/x", "block", at(1), None),
    ]
    assert_rows(
        build_validity_intervals(create_df(spark, ENTRIES_SCHEMA, entries)), expected
    )


def test_block_status_matches_log_replay(spark):
    rng = random.Random(1)
    hosts = ["a.example", "x.a.example", "y.x.a.example", "xa.example"]
    paths = ["", "p", "p/q", "pq", "p/q/r"]
    timestamps = range(SECONDS_PER_DAY // 2, 6 * SECONDS_PER_DAY, SECONDS_PER_DAY // 2)
    entries = [
        (
            rng.choice(["one", "two", None]),
            f"{rng.choice(hosts)}/{rng.choice(paths[:3])}".rstrip("/"),
        )
        + (
            rng.choice(ACTIONS),
            rng.choice(timestamps),
            rng.choice([None, rng.choice(timestamps)]),
        )
        for _ in range(120)
    ]
    fetches = [
        (host, path, ts + offset)
        for host, path, ts, offset in product(hosts, paths, timestamps, (-1, 0))
    ]
    fetches += fetches[-1:] * 300
    classified_df = classify_captures(
        create_df(
            spark,
            CAPTURES_SCHEMA,
            [(f"http://{host}/{path}", at(ts)) for host, path, ts in fetches],
        ),
        create_df(
            spark,
            ENTRIES_SCHEMA,
            [(*entry[:3], at(entry[3]), at(entry[4])) for entry in entries],
        ),
    )
    assert_rows(
        classified_df.select("url", "fetched_at", "blocked", "n_active"),
        [
            (
                f"http://{host}/{path}",
                at(ts),
                *expected_block_status(host, path, ts, entries),
            )
            for host, path, ts in fetches
        ],
    )
    assert not any(
        node in get_executed_plan(classified_df)
        for node in ("Python", "Cartesian", "NestedLoop")
    )


def test_scales_to_many_entries_and_fetches_for_one_host(spark):
    # A cross join of fetches and intervals would take ten billion comparisons.
    timestamps_df = spark.range(100_000).selectExpr(
        "id", "TIMESTAMP_NTZ '2025-03-09' + id * INTERVAL 1 SECOND / 10 AS time"
    )
    entries_df = timestamps_df.selectExpr(
        "'list' AS list_name",
        "'a.example' AS pattern",
        "if(id % 3 = 0, 'block', 'allow') AS action",
        "time",
    )
    captures_df = timestamps_df.selectExpr(
        "id", "'a.example/' || id AS url", "time AS fetched_at"
    )
    classified_df = classify_captures(
        captures_df, entries_df.withColumnRenamed("time", "effective_at")
    )
    is_correct = "blocked = (id % 3 = 0) AND n_active = 1 AND valid_from = fetched_at"
    assert_rows(
        classified_df.selectExpr("count(*)", f"count_if({is_correct})"),
        [(100_000, 100_000)],
    )


def test_url_variants_do_not_bypass_blocklist(spark):
    blocked_urls = [
        " HTTPS://user:word@WWW.Bad.Example.:8080/a%20b/c?x=1#y",
        "bad.example:80//./other/../a b",
        "//bad%2Eexample\\a b",
        "http://10.0.0.1/",
        "http://[::1]:80/" + "deep/" * 300_000,
        "deep." * 300_000 + "bad.example/a b",
    ]
    allowed_urls = [
        "http://bad.example/A b",
        "http://bad.example@good.example/a b",
        "http://9.10.0.0.1",
        "%",
        "",
        None,
    ]
    entries = [
        ("list", pattern, "block", at(0), None)
        for pattern in ("bad.example/a b", "10.0.0.1", "[::1]")
    ]
    captures = [(url, at(1)) for url in blocked_urls + allowed_urls] + [
        (blocked_urls[0], None)
    ]
    captures = with_clashing_columns(create_df(spark, CAPTURES_SCHEMA, captures))
    filtered_df = drop_blocked(
        captures, create_df(spark, ENTRIES_SCHEMA, entries).drop("expires_at")
    )
    assert_columns_unchanged(filtered_df, captures)
    assert_rows(
        filtered_df.select("url"), [(url,) for url in (*allowed_urls, blocked_urls[0])]
    )


def test_empty_tables(spark):
    captures_df = with_clashing_columns(
        create_df(spark, CAPTURES_SCHEMA, [("a.example", at(1))])
    )
    entries_df = create_df(
        spark, ENTRIES_SCHEMA, [("list", "a.example", "block", at(0), None)]
    )
    assert_rows(
        classify_captures(captures_df, entries_df.limit(0)).select(
            "blocked", "n_active", "pattern"
        ),
        [(False, 0, None)],
    )
    assert classify_captures(captures_df.limit(0), entries_df).collect() == []
