"""Secrets in texts, also under layers of encoding.

A text is the first item of a worklist.  Each item is scanned with the rules,
then unwrapped: escapes (``%3D``, ``\\u003d``, ``\\x3d``, ``&#61;``) are replaced
in place, and runs of base64 become texts of their own, unpacked first if they
are compressed.  What comes out joins the worklist until nothing new appears.
A text that was already seen at the same place is a cycle and is left out.

Every finding carries its place in the original text: the characters that it
was written with, or the whole run that it was packed in.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.staging import small_batches
from rollstream.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: what it looks like, which group must have at least
    ``least`` characters, and a cheap pattern that every match contains."""

    kind: str
    pattern: re.Pattern
    group: int
    least: int
    sign: str


RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16, r"AKIA[A-Z0-9]{12}"),
    Rule("hex", re.compile(r"[0-9a-f]+"), 0, 32, r"[0-9a-f]{32}"),
)
#: Reported for what would take more than ``most`` characters to unpack.
SEALED = "sealed"

#: An escaped percent sign may be escaped again and again; one step unwraps it.
ESCAPE = re.compile(
    r"(?:%(?:25)*[0-9A-Fa-f]{2})+|(?:\\(?:u005[cC])*u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});"
)
#: The shortest secret has 14 bytes, which take 19 characters.  Lines of wrapped
#: base64 belong together.
BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{60,76}\r?\n)*[A-Za-z0-9+/_-]{19,}={0,2}")
WRAPPED = (r"%[0-9A-Fa-f]{2}|\\[ux][0-9A-Fa-f]{2}|&#[0-9xX]", r"[A-Za-z0-9+/_-]{19}")
TO_STANDARD = str.maketrans("-_", "+/", "\r\n=")


class Layer(NamedTuple):
    """A text, how it was unwrapped, and where its characters come from."""

    text: str
    path: tuple[str, ...]
    place: Callable[[int, int], tuple[int, int]]


class TooLarge(Exception):
    """Unpacked data exceeds what is left of the limit."""


def _unpacked(data: bytes, most: int) -> tuple[str, bytes]:
    """``(format, content)`` of compressed data, or ``("", data)``."""
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2]) % 31 == 0):
        name, new = "deflate", lambda: zlib.decompressobj(47)
    elif data[:3] == b"BZh":
        name, new = "bzip2", bz2.BZ2Decompressor
    elif data[:6] == b"\xfd7zXZ\x00":
        name, new = "xz", lzma.LZMADecompressor
    else:
        return "", data
    found, rest = b"", data
    while rest:  # archives may be chained
        one = new()
        try:
            found += one.decompress(rest, most + 1 - len(found))
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            break
        if len(found) > most:
            raise TooLarge
        rest = one.unused_data if one.eof else b""
    return (name, found) if found else ("", data)


def _characters(escape: str, most: int) -> tuple[str, str]:
    """``(how, text)`` for a run of escapes."""
    if escape[0] == "&":
        number = int(escape[3:-1], 16) if escape[2] in "xX" else int(escape[2:-1])
        return "entity", chr(number) if number < 0x110000 and not 0xD800 <= number < 0xE000 else "�"
    if escape[:2] != "\\x" and escape[0] == "\\":
        units = bytes.fromhex("".join(re.findall(r"u([0-9A-Fa-f]{4})(?=\\|$)", escape)))
        return "unicode", units.decode("utf-16-be", "replace")
    digits = re.findall(r"([0-9A-Fa-f]{2})(?=[%\\]|$)", escape)
    name, data = _unpacked(bytes.fromhex("".join(digits)), most)
    return ("url" if escape[0] == "%" else "bytes") + (name and f">{name}"), data.decode("utf-8", "replace")


def _without_escapes(layer: Layer, most: int) -> Layer | None:
    """The text with all escapes replaced by what they stand for."""
    parts, how = [], {}
    # Where each replaced piece begins and ends, in the new text and the old.
    begins, pieces = [], []
    at = length = 0
    for match in ESCAPE.finditer(layer.text):
        name, text = _characters(match[0], most)
        parts += [layer.text[at : match.start()], text]
        length += match.start() - at
        begins.append(length)
        pieces.append((length + len(text), match.start(), match.end()))
        length += len(text)
        at = match.end()
        how[name] = None
    if not parts:
        return None

    def place(start: int, end: int) -> tuple[int, int]:
        ends = []
        for position, last in ((start, False), (end - 1, True)):
            k = bisect_right(begins, position) - 1
            if k < 0:
                ends.append(position + last)
            elif position < pieces[k][0]:
                ends.append(pieces[k][2] if last else pieces[k][1])
            else:
                ends.append(pieces[k][2] + position - pieces[k][0] + last)
        return layer.place(*ends)

    return Layer("".join(parts) + layer.text[at:], (*layer.path, *how), place)


def _packed_texts(layer: Layer, most: int):
    """``(layer, None)`` for each run of base64, or ``(None, place)`` for one
    that is too large."""
    for match in BASE64.finditer(layer.text):
        run = match[0].translate(TO_STANDARD)
        run = run[: len(run) - (len(run) % 4 == 1)]
        place = layer.place(match.start(), match.end())
        try:
            name, data = _unpacked(binascii.a2b_base64(run + "=" * (-len(run) % 4)), most)
        except TooLarge:
            yield None, place
            continue
        path = (*layer.path, "base64", *([name] if name else []))
        yield Layer(data.decode("utf-8", "replace"), path, lambda start, end, place=place: place), None


def matches(text: str, rules: tuple[Rule, ...] = RULES):
    """``(number of the rule, start, end)`` of each match that is long enough."""
    for k, rule in enumerate(rules):
        for match in rule.pattern.finditer(text):
            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                yield k, match.start(), match.end()


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES, most: int = 1 << 26) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, path)`` of each secret, by start, then in the order
    of the rules.  ``path`` tells how it was unwrapped, and is empty for plain
    text.

    All layers together may have ``most`` characters.  A run that would exceed
    them is itself a finding, of kind ``sealed``.
    """
    found: dict[tuple[int, int, int], str] = {}
    first = Layer(text, (), lambda start, end: (start, end))
    work, seen, left = [first], {(text, 0, len(text))}, most
    while work:
        layer = work.pop(0)
        for k, start, end in matches(layer.text, rules):
            start, end = layer.place(start, end)
            found.setdefault((start, k, end), ">".join(layer.path))
        if not layer.text:
            continue
        try:
            new = [(_without_escapes(layer, left), None)]
        except TooLarge:
            new = [(None, layer.place(0, len(layer.text)))]
        for inner, sealed in [*new, *_packed_texts(layer, left)]:
            if inner is not None and inner.text:
                key = (inner.text, *inner.place(0, len(inner.text)))
                if key in seen:
                    continue
                seen.add(key)
                sealed = None if len(inner.text) <= left else key[1:]
                if sealed is None:
                    left -= len(inner.text)
                    work.append(inner)
            if sealed:
                found.setdefault((sealed[0], len(rules), sealed[1]), ">".join(layer.path))
    names = [rule.kind for rule in rules] + [SEALED]
    return [(names[k], start, end, path) for (start, k, end), path in sorted(found.items())]


def secrets_of(text: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array column of ``kind``, ``start``, ``end`` (code points, end exclusive)
    and ``path`` for a text column.  Null and empty texts have none."""
    signs = "|".join(f"(?:{sign})" for sign in (*[rule.sign for rule in rules], *WRAPPED))

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, path: string>>")
    def scan(column: pa.Array) -> pa.Array:
        from rollstream.llm.secret_scan import find_secrets

        # Most texts hold neither a secret nor anything encoded.
        flagged = pc.fill_null(pc.match_substring_regex(column, signs), False).to_pylist()
        names = ("kind", "start", "end", "path")
        rows = [
            [dict(zip(names, one)) for one in find_secrets(text.as_py(), rules)] if flag else []
            for text, flag in zip(column, flagged)
        ]
        kinds = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "path": pa.string()}
        return pa.array(rows, pa.list_(pa.struct(kinds)))

    return scan(text)


def scan_secrets(docs: DataFrame, text: str = "text", column: str = "secrets") -> DataFrame:
    """``docs`` with one more column: the secrets of each text."""
    small_batches(docs.sparkSession)
    return docs.withColumn(column, secrets_of(text))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: how many of each kind stand in plain text, a
    digest of their places, and the places of all, encoded ones included."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    plain = F.filter("secrets", lambda s: s["path"] == "")
    return found.select(
        "doc_id",
        *[_count(plain, rule.kind).alias(f"n_{rule.kind}") for rule in RULES],
        F.sha2(_joined(plain), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
