"""Strict JSON parsing."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorsight.functions.columns import column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The key is random so that crafted input cannot close the envelope and inject its own.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"


def parse_document(text: Column | str, schema: str) -> Column:
    """Parse a JSON object, returning null rather than a partial result if it is malformed or violates the schema.

    Spark's parser returns partial results for malformed documents and ignores trailing content.
    To detect both, the text is wrapped in an envelope: an array whose second element is a sentinel, which is
    parsed only if the text is exactly one valid JSON value.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":['),
            column(text),
            F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
        ),
        f"{_SENTINEL_KEY} ARRAY<STRUCT<{schema}, {_SENTINEL_KEY} BOOLEAN>>, damage STRING",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
    )

    def extract_document(parsed: Column) -> Column:
        documents = parsed[_SENTINEL_KEY]
        is_valid = (
            parsed.damage.isNull()
            & (F.size(documents) == 2)
            & F.get(documents, 1)[_SENTINEL_KEY]
        )
        return F.when(is_valid, F.get(documents, 0).dropFields(_SENTINEL_KEY))

    # Bind the envelope to a lambda argument so it is parsed only once, however Spark rewrites the expression.
    return F.get(F.transform(F.array(envelope), extract_document), 0)


def parse_leniently(text: Column | str, schema: str) -> Column:
    """Parse like :func:`parse_document`, but set fields of the wrong type to null instead of rejecting the document."""
    is_object = parse_document(text, "ignored STRING").isNotNull()
    return F.when(is_object, F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def variant_as_string(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def variant_as_long(value: Column) -> Column:
    """Cast a variant to long if it holds a number with no fractional part, otherwise return null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    long_value = value.try_cast("long")
    return F.when(is_number & (long_value == value.try_cast("double")), long_value)
