"""Finding secrets: passwords and keys that were left in texts.

One pass of an Aho-Corasick automaton finds the words that every secret format has. A format's pattern
is only tried at such a hit, and formats that carry a checksum or a structure of their own have to pass it.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import string
import zlib
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from leadflow.llm.spans import Span, find_in_texts

KINDS = ("assign", "access", "hex", "github", "npm", "jwt", "private_key")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
JWT = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
JWT_PART = re.compile(r"[A-Za-z0-9_-]+")
PRIVATE_KEY = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END \1PRIVATE KEY-----")

# Lower-case words with the pattern they call for; ``assign`` words start the match itself.
WORDS = {**dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"), "akia": "access",
         **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "github"), "npm_": "npm", "eyj": "jwt",
         "-----begin": "private_key"}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
LEAST_HEX = 16
IS_HEX = bytes(ord("x") if chr(b) in "0123456789abcdef" else ord(".") for b in range(256))


def _sum_matches(m: re.Match) -> bool:
    """The last six characters are the CRC-32 of the others in base 62."""
    value, digits = zlib.crc32(m[1].encode()), ""
    while value:
        value, rest = divmod(value, 62)
        digits = BASE62[rest] + digits
    return digits.rjust(6, "0") == m[2]


def _has_header(m: re.Match) -> bool:
    """The first part decodes to a JSON object that names an algorithm."""
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(m[1] + "=" * (-len(m[1]) % 4)))
    except (ValueError, TypeError):
        return False


def _has_length(m: re.Match) -> bool:
    """The body decodes to a DER sequence of just the length it states, or to an OpenSSH key."""
    try:
        body = base64.b64decode("".join(m[2].split()), validate=True)
    except binascii.Error:
        return False
    if body.startswith(b"openssh-key-v1\0"):
        return True
    if len(body) < 2 or body[0] != 0x30:
        return False
    extra = body[1] & 0x7F if body[1] & 0x80 else 0
    stated = int.from_bytes(body[2:2 + extra], "big") if extra else body[1]
    return len(body) == 2 + extra + stated


RULES = {
    "assign": (ASSIGN, lambda m: len(m[1]) >= 12),
    "access": (ACCESS, lambda m: len(m[0]) >= 18),
    "github": (GITHUB, _sum_matches),
    "npm": (NPM, _sum_matches),
    "jwt": (JWT, _has_header),
    "private_key": (PRIVATE_KEY, _has_length),
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for word, kind in WORDS.items():
        words.add_word(word, (len(word), kind))
    words.make_automaton()
    return words


def secret_spans(text: str) -> list[Span]:
    # One byte for each code point keeps positions; no format has other than ASCII characters.
    plain = text.encode("ascii", "replace")
    spans, done = [], dict.fromkeys(RULES, 0)
    for last, (length, kind) in _automaton().iter(plain.lower().decode("ascii")):
        start = last + 1 - length
        if start < done[kind]:
            continue
        pattern, valid = RULES[kind]
        if m := pattern.match(text, start):
            done[kind] = m.end()  # a match that fails its check is not tried again from inside
            if valid(m):
                spans.append((kind, start, m.end(), kind in ("assign", "access")))
        elif kind == "jwt":
            done[kind] = JWT_PART.match(text, start).end()  # what follows the part fails every hit in it
    digits = plain.translate(IS_HEX)
    start = digits.find(b"x" * LEAST_HEX)
    while start >= 0:
        end = digits.find(b".", start)
        end = len(digits) if end < 0 else end
        spans.append(("hex", start, end, True))
        start = digits.find(b"x" * LEAST_HEX, end)
    return spans


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row, with the spans of secrets in its text.

    ``fixed`` marks assignments, access keys and long hexadecimal numbers; the other kinds had to pass the
    check that their format carries. NULL and empty texts have no spans; repeated rows and NULL ids come
    back as they are.
    """
    return find_in_texts(docs, lambda: secret_spans, id_col, text_col)
