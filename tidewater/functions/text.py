"""Text column functions with the exact edge behaviour sensor jobs rely on.

All are native Spark expressions, so they stay inside whole-stage code
generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def split_tokens(text: Column) -> Column:
    """Split on each U+0020 space, keeping leading and inner empty tokens and
    dropping trailing ones: ``'a  b '`` gives ``['a', '', 'b']``, ``' a'`` gives
    ``['', 'a']``, ``''`` gives ``['']`` and a line of spaces gives ``[]``.
    Tabs and other white space stay inside tokens.  Null stays null.

    ``rtrim`` removes only U+0020, so trimming first and splitting with no
    limit drops exactly the trailing empty tokens.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual
    Plane count two, every other code point one.  (``length`` counts code points.)"""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


# Signed 32-bit polynomial string hash over UTF-16 code units: h = 31 * h + unit,
# wrapping at every step; the empty string hashes to 0.  Each code unit is one
# four-digit group of the UTF-16BE hex form.
STRING_HASH_SQL = (
    "aggregate("
    "transform(regexp_extract_all(hex(encode({s}, 'UTF-16BE')), '.{{4}}', 0), u -> cast(conv(u, 16, 10) as bigint)), "
    "cast(0 as bigint), "
    "(h, u) -> pmod(h * 31 + u, 4294967296), "
    "h -> cast(if(h >= 2147483648, h - 4294967296, h) as int))"
)

STRING_HASH_FUNCTION = "string_hash32"


def string_hash32(text: Column) -> Column:
    """The 32-bit string hash of ``text`` as a column expression; null for null.

    The same computation as ``STRING_HASH_SQL``, written with column lambdas.
    """
    units = F.transform(
        F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit(".{4}"), 0),
        lambda u: F.conv(u, 16, 10).cast("long"),
    )
    return F.when(
        text.isNotNull(),
        F.aggregate(
            units,
            F.lit(0).cast("long"),
            lambda h, u: F.pmod(h * 31 + u, F.lit(4294967296)),
            lambda h: F.when(h >= 2147483648, h - 4294967296).otherwise(h).cast("int"),
        ),
    )


def register_string_hash(spark: SparkSession, name: str = STRING_HASH_FUNCTION) -> str:
    """Register the hash as a temporary SQL function, callable from SQL and from
    ``F.call_function(name, col)``.  Returns the name."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
        f"RETURN {STRING_HASH_SQL.format(s='s')}"
    )
    return name
