"""Strict JSON parsing of response bodies.

``from_json`` stops after the first value, so it accepts ``{} and more``. To reject trailing content, the body is
wrapped in an array with a sentinel as the second element, which is only reached if the body is exactly one value.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that a response body cannot spoof the sentinel.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse_json_object(body: Column, fields: dict[str, str]) -> Column:
    """Parse a body containing exactly one JSON object into a struct of ``fields`` (name to type).

    A field is null if it cannot be parsed as its type, including when it contains a syntax error. A null field
    therefore does not indicate whether the body is valid; use ``is_json_object`` to check.
    """
    fields_ddl = ", ".join(
        f"{name}: {dtype}"
        for name, dtype in (fields | {_END_SENTINEL: "BOOLEAN"}).items()
    )
    wrapped = F.concat(F.lit("["), body, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = F.from_json(wrapped, f"ARRAY<STRUCT<{fields_ddl}>>", STRICT_JSON)

    def unwrap(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & F.get(pair, 1)[_END_SENTINEL], F.get(pair, 0)
        )

    # Bind the parsed value to a lambda variable via a one-element array, so the body is parsed only once.
    return F.get(F.transform(F.array(parsed), unwrap), 0)


def is_json_object(body: Column) -> Column:
    """Check whether the body is exactly one valid JSON object. Never returns null."""
    return parse_json_object(body, {}).isNotNull()


def get_json_field(body: Column, key: str, dtype: str) -> Column:
    """Extract a field from an already validated body. Return null if it is missing, null or not of type ``dtype``."""
    return F.from_json(body, f"{key} {dtype}", STRICT_JSON)[key]


def quote_json_numbers(body: Column) -> Column:
    """Quote the numbers in a valid JSON body to avoid precision loss during parsing."""
    return F.regexp_replace(
        body, r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)', '"$1$2"'
    )


def successful_response_body() -> Column:
    """Return the response ``body``, or null on a transport failure (null ``status``) or HTTP error."""
    return F.when(F.col("status") < 400, F.col("body"))
