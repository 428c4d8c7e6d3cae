"""Secret detection rules based on publicly documented prefixes, formats and checksums."""

from collections.abc import Callable
from typing import NamedTuple

from gridloom.llm.checksums import (
    has_armor_crc24,
    has_crc32_suffix,
    has_jose_header,
    passes_base58check,
    passes_bech32,
    passes_luhn,
    passes_mod97,
)


class SecretRule(NamedTuple):
    """A detection rule. ``pattern`` is tried only where one of ``keywords`` starts, so matches must begin with one.

    Keywords are matched against a normalised ``view`` of the text. ``"letters"`` lower-cases A to Z. The other views
    detect secrets without a fixed prefix by their format: ``"hex"`` maps 0 to 9 and a to f to ``0``, ``"shape"`` maps
    digits to ``0`` and upper-case letters to ``A``, and ``"token"`` maps all letters and digits to ``0``.

    The secret is the named group ``secret`` if the pattern has one, otherwise the whole match. It is reported only if
    it passes ``is_valid``. With ``whole_match``, the reported span covers the full match, including any key name
    before the value.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool] = bool
    view: str = "letters"
    whole_match: bool = False


def min_length_validator(min_length: int) -> Callable[[str], bool]:
    """Return a validator that accepts secrets of at least ``min_length`` characters."""
    return lambda secret: len(secret) >= min_length


BASE58_DIGIT = "[1-9A-HJ-NP-Za-km-z]"
ARMOR_BODY_PATTERN = r"(?:(?!-----)[\x09\x0A\x0D\x20-\x7E]){32,}+"

RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        min_length_validator(6),
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length_validator(20)),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length_validator(24), "hex"),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        has_crc32_suffix,
    ),
    SecretRule("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", has_crc32_suffix),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        passes_bech32,
    ),
    SecretRule(
        "wallet_root",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv{BASE58_DIGIT}{{107}}\b",
        passes_base58check,
    ),
    SecretRule(
        "wallet_key",
        ("0" * 51,),
        rf"\b[5KL]{BASE58_DIGIT}{{50,51}}\b",
        passes_base58check,
        "token",
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"(?<![\w.-])(?:3[47]\d{13}|(?:4\d|5[1-5]|2[2-7]|6[05])\d\d([ -]?)\d{4}\1\d{4}\1\d{4})(?![\w-])",
        passes_luhn,
        "shape",
    ),
    SecretRule(
        "iban",
        ("AA000", "AA00A", "AA00 0", "AA00 A"),
        r"\b[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)\b",
        passes_mod97,
        "shape",
    ),
    SecretRule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{4,}+\.[\w-]{16,}",
        has_jose_header,
    ),
    SecretRule(
        "pgp_key",
        ("-----begin pgp private",),
        rf"-----BEGIN PGP PRIVATE KEY BLOCK-----\r?\n{ARMOR_BODY_PATTERN}-----END PGP PRIVATE KEY BLOCK-----",
        has_armor_crc24,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        rf"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----{ARMOR_BODY_PATTERN}-----END \1-----",
    ),
    SecretRule(
        "url_password",
        ("://",),
        r"://[^\s/:@]*+:(?P<secret>[^\s/@]++)@[\w\[]",
        min_length_validator(4),
    ),
    SecretRule(
        "bearer",
        ("authorization",),
        r"(?i:authorization\W{1,4}(?:bearer|basic)) (?P<secret>[\w+/.~=-]{16,})",
    ),
    SecretRule("gitlab", ("glpat-",), r"\bglpat-[\w-]{20,}"),
    SecretRule(
        "slack",
        ("xoxa-", "xoxb-", "xoxp-", "xoxr-"),
        r"\bxox[abpr]-\d{6,}-[A-Za-z0-9-]{10,}",
    ),
    SecretRule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("google", ("aiza",), r"\bAIza[\w-]{35}(?![\w-])"),
    SecretRule("pypi", ("pypi-age",), r"\bpypi-AgE[\w-]{50,}"),
)
