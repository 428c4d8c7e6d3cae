"""Validators for the integrity checks built into credential formats, used to filter out false positives."""

import base64
import hashlib
import json
import re
import string
import zlib
from functools import reduce

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = re.sub("[0OIl]", "", BASE62)
# Bech32 alphabet and generator (BIP 173).
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
# OpenPGP CRC-24 initial value and polynomial (RFC 4880).
CRC24_INIT = 0xB704CE
CRC24_POLYNOMIAL = 0x1864CFB


def has_crc32_suffix(token: str) -> bool:
    """Check that the token ends in a six-character base62 CRC-32 of the payload after the prefix's underscore."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def passes_luhn(number: str) -> bool:
    """Check that the last digit is a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Check that an IBAN's third and fourth characters are valid mod-97 check digits."""
    iban = account.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def passes_base58check(key: str) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def passes_bech32(key: str) -> bool:
    """Check that the last six characters are a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        terms = [
            term
            for bit, term in enumerate(BECH32_GENERATOR)
            if remainder >> 25 + bit & 1
        ]
        remainder = reduce(int.__xor__, terms, (remainder & 0x1FFFFFF) << 5 | value)
    return remainder == 1


def has_armor_crc24(block: str) -> bool:
    """Check that an ASCII-armored OpenPGP block matches its CRC-24 checksum line, if it has one."""
    *lines, last_line = [
        line
        for line in map(str.strip, block.splitlines()[:-1])
        if line and ":" not in line
    ]
    if not last_line.startswith("="):
        return bool(lines)
    crc = CRC24_INIT
    for byte in _decode_base64("".join(lines[1:])):
        crc ^= byte << 16
        for _ in range(8):
            crc = crc << 1 ^ (CRC24_POLYNOMIAL if crc >> 23 else 0)
    return crc.to_bytes(3) == _decode_base64(last_line[1:])


def has_jose_header(token: str) -> bool:
    """Check that a JWT's header decodes to JSON containing ``alg``."""
    try:
        return "alg" in json.loads(_decode_base64(token.partition(".")[0]))
    except (ValueError, RecursionError):
        return False


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes if decoding fails."""
    try:
        return base64.urlsafe_b64decode(text + "==")
    except ValueError:
        return b""
