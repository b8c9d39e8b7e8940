"""Column expressions shared by the operators; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; every other value, NULL included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def split_tokens(c: Column | str) -> Column:
    """Split on every single space. Empty pieces are kept, so a double space
    yields an empty-string token and a trailing space a trailing one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, " ", -1)


def parse_iso_date(c: Column | str, what: str = "date") -> Column:
    """ISO ``yyyy-MM-dd`` text to a date. NULL stays NULL; other text fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"invalid {what}: "), c))).otherwise(parsed)


def lower_name(c: Column | str) -> Column:
    """Case-folded name used wherever names compare ignoring case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(c)


def json_string(c: Column | str) -> Column:
    """A JSON string literal with ASCII-only output.

    Quote and backslash get a backslash; newline, carriage return, tab,
    backspace and form feed get their short escapes; every other character
    outside printable ASCII becomes lower-case ``\\uXXXX`` escapes of its
    UTF-16 code units (a surrogate pair for characters beyond the BMP).
    """
    c = F.col(c) if isinstance(c, str) else c
    chars = F.regexp_extract_all(c, F.lit("(?s)(.)"), 1)

    def escape(ch: Column) -> Column:
        return (
            F.when(ch == '"', F.lit('\\"'))
            .when(ch == "\\", F.lit("\\\\"))
            .when(ch == "\n", F.lit("\\n"))
            .when(ch == "\r", F.lit("\\r"))
            .when(ch == "\t", F.lit("\\t"))
            .when(ch == "\b", F.lit("\\b"))
            .when(ch == "\f", F.lit("\\f"))
            .when(ch.rlike("^[ -~]$"), ch)
            .otherwise(F.regexp_replace(F.lower(F.hex(F.encode(ch, "UTF-16BE"))),
                                        "(.{4})", "\\\\u$1"))
        )

    return F.concat(F.lit('"'), F.array_join(F.transform(chars, escape), ""), F.lit('"'))


def name_based_uuid(namespace_hex: str, name: Column) -> Column:
    """A version-5 (SHA-1, name-based) UUID as text, from a namespace and a name.

    Deterministic, so a recomputed task gives the same value as the first try.
    """
    h = F.sha1(F.concat(F.unhex(F.lit(namespace_hex.replace("-", ""))), F.encode(name, "UTF-8")))
    variant = F.lower(F.lpad(F.hex(
        (F.conv(F.substring(h, 17, 2), 16, 10).cast("int").bitwiseAND(0x3F)).bitwiseOR(0x80)
    ), 2, "0"))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 19, 2)),
        F.substring(h, 21, 12),
    )
