"""Tests for secret scanning. All credentials, keys and account numbers are synthetic or published examples."""

import base64
import hashlib
import random
import re
import zlib

import pytest

from gridloom.llm import checksums
from gridloom.llm.secret_rules import RULES
from gridloom.llm.secret_scans import mask_secrets, scan_secrets
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_docs_df,
    with_clashing_columns,
)


def digits(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def make_crc_token(prefix):
    body = "madeUp" * 5
    return f"{prefix}_{body}{digits(zlib.crc32(body.encode()), checksums.BASE62, 6)}"


def base58check(payload, width):
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return digits(int.from_bytes(payload + checksum), checksums.BASE58, width)


def make_armored_block(label, body):
    return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"


def make_jwt(header):
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=")
        for part in (header, b'{"sub":1}', b"s" * 32)
    )


# 21CF02 ("Ic8C" in base64) is the published CRC-24 check value for "123456789".
PGP_BODY = f"Comment: made up\n\n{base64.b64encode(b'123456789').decode()}\n=Ic8C"
VALID_SECRETS = {
    "github": make_crc_token("ghp"),
    "npm": make_crc_token("npm"),
    "wallet_key": base58check(b"\x80" + b"k" * 32, 51),
    "wallet_root": base58check(bytes.fromhex("0488ADE4") + bytes(74), 111),
    "card": "4111 1111 1111 1111",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "jwt": make_jwt(b'{"alg":"HS256"}'),
    "pgp_key": make_armored_block("PGP PRIVATE KEY BLOCK", PGP_BODY),
    "private_key": make_armored_block("RSA PRIVATE KEY", "made+up/" * 8),
}
INVALID_SECRETS = [
    *(
        VALID_SECRETS[kind][:-1] + "9"
        for kind in ("github", "npm", "wallet_key", "wallet_root", "card", "iban")
    ),
    make_jwt(b'{"typ":"none"}'),
    VALID_SECRETS["pgp_key"].replace("=Ic8C", "=Ic8D"),
]


def scan_full_text(text):
    matches = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            group = match.re.groupindex.get("secret", 0)
            if rule.is_valid(match[group]):
                matches.append((match.start(group), rule_index, match.end(group)))
    return [
        {"kind": RULES[rule_index].kind, "start": start, "end": end}
        for start, rule_index, end in sorted(matches)
    ]


def test_checksums_accept_valid_secrets_and_reject_false_positives(spark):
    rows = collect_sorted_by_id(
        scan_secrets(
            create_docs_df(
                spark,
                [
                    f"é😀 {secret}."
                    for secret in (*VALID_SECRETS.values(), *INVALID_SECRETS)
                ],
            )
        )
    )
    expected = [
        [{"kind": kind, "start": 3, "end": 3 + len(secret)}]
        for kind, secret in VALID_SECRETS.items()
    ]
    assert [row["secrets"] for row in rows] == expected + [[]] * len(INVALID_SECRETS)


@pytest.mark.parametrize(
    "example", ["A12UEL5L", "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"]
)
def test_bech32_validates_published_test_vectors(example):
    assert checksums.passes_bech32(example)
    assert not checksums.passes_bech32(example[:-1] + "2")


def test_prefiltered_scan_matches_full_text_scan(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apiKEY",
        "toKen",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
    ]
    fragments += [
        "AKIA",
        "akia",
        "MADEUP00",
        "0123456789abcdef",
        "://me:",
        "@host",
        "Authorization: Bearer ",
    ]
    fragments += ["é", "😀", "abc", "MADEUP00" * 2, *VALID_SECRETS.values()]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
    ]
    texts += [
        "token=token: abcdefgh",
        "f" * 300_000,
        "text " * 300_000 + "secret=at-the-end",
        "eyJ" * 100_000,
    ]
    rows = collect_sorted_by_id(
        scan_secrets(with_clashing_columns(create_docs_df(spark, texts)))
    )
    assert [row["secrets"] for row in rows] == [scan_full_text(text) for text in texts]
    assert {secret["kind"] for row in rows for secret in row["secrets"]} >= {
        "assign",
        "access",
        "hex",
        *VALID_SECRETS,
    }


def test_masking_replaces_overlapping_secrets_once(spark):
    texts = [
        f'😀 token = "{"ab" * 20}" and {VALID_SECRETS["card"]}',
        "clean",
        "clean",
        None,
    ]
    docs = with_clashing_columns(create_docs_df(spark, texts))
    masked_df = mask_secrets(docs)
    assert_columns_unchanged(masked_df, docs)
    assert_rows(
        masked_df.select("text"),
        [('😀 token = "[SECRET]" and [SECRET]',), ("clean",), ("clean",), (None,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_docs_df(spark, [])).collect() == []
