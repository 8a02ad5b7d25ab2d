"""Strict parsing of top-level JSON fields, without type coercion.

``from_json`` alone is too permissive for validation: it ignores text after the first value, accepts single
quotes and coerces numbers to strings. Here a string counts as an object only if it is exactly one valid JSON
object, and a field is non-null only if it has the expected type and format.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_LENGTH = len("YYYY-MM-DDTHH:MM:SS")


@dataclass(frozen=True)
class IntegerField:
    """A 64-bit integer field with no fraction or exponent. With ``or_digits``, digit strings are also accepted."""

    name: str
    or_digits: bool = False
    usual_form = r"(?:[1-9]\d*+|0)"

    def from_parsed(self, value: Column) -> Column:
        string_value = _cast_if_type(value, "STRING")
        quoted_int = F.when(
            F.lit(self.or_digits) & string_value.rlike(r"\A\d++\z"),
            string_value.try_cast("bigint"),
        )
        return F.coalesce(_cast_if_type(value, "BIGINT"), quoted_int)

    def from_usual(self, text: Column, position: int, is_last: bool) -> Column:
        if is_last:
            return F.substring_index(F.substring_index(text, ":", -1), "}", 1).try_cast(
                "bigint"
            )
        return F.substring_index(
            F.substring_index(text, ",", position + 1), ":", -1
        ).try_cast("bigint")


@dataclass(frozen=True)
class TimestampField:
    """A string field that matches ``pattern`` and starts with a valid timestamp, parsed to second precision."""

    name: str
    pattern: str
    usual_form: str = r'"[1-9]\d\d\d-\d\d-\d\dT\d\d:00:00"'

    def from_parsed(self, value: Column) -> Column:
        string_value = _cast_if_type(value, "STRING")
        timestamp = F.substring(string_value, 1, _TIMESTAMP_LENGTH).try_cast(
            "timestamp_ntz"
        )
        return F.when(string_value.rlike(rf"\A(?!0000){self.pattern}\z"), timestamp)

    def from_usual(self, text: Column, position: int, is_last: bool) -> Column:
        """Extract the timestamp by byte offset: its length is fixed and at most two spaces can shift its start."""
        min_offset = (
            F.octet_length(F.substring_index(text, ",", position))
            + len(f',"{self.name}":"')
            + 1
        )
        fragment = F.substring(
            text.cast("binary"), min_offset, F.lit(_TIMESTAMP_LENGTH + 2)
        ).cast("string")
        return F.substring(
            fragment, F.instr(fragment, "-") - len("YYYY"), F.lit(_TIMESTAMP_LENGTH)
        ).try_cast("timestamp_ntz")


def parse_json_fields(
    df: DataFrame, column: str, fields: Sequence[IntegerField | TimestampField]
) -> DataFrame:
    """Add ``is_object`` and one column per field, null if missing or invalid. Duplicate keys use the last value.

    Producers normally write exactly these fields, in this order and in their canonical format (``usual_form``). Such
    rows take a substring-based fast path, which is several times faster than JSON parsing and gives the same result.
    """
    text = F.col(column)
    is_canonical = F.col("_is_usual")
    document = F.col("_document")
    canonical_pattern = ", ?+".join(
        f'"{field.name}": ?+{field.usual_form}' for field in fields
    )
    output_columns = [(is_canonical | document.isNotNull()).alias("is_object")]
    for position, field in enumerate(fields):
        extracted = field.from_usual(
            text, position, is_last=position == len(fields) - 1
        )
        output_columns.append(
            F.when(is_canonical, extracted)
            .otherwise(field.from_parsed(document[field.name]))
            .alias(field.name)
        )
    # Use a single-row generator so Catalyst does not duplicate the parsing expressions in every downstream filter.
    return (
        df.withColumn("_is_usual", text.rlike(r"\A\{" + canonical_pattern + r"\}\z"))
        .withColumn(
            "_document", F.when(~is_canonical, _parse_json_object(text, fields))
        )
        .select(*df.columns, F.inline(F.array(F.struct(*output_columns))))
        .fillna(False, "is_object")
    )


def _parse_json_object(
    text: Column, fields: Sequence[IntegerField | TimestampField]
) -> Column:
    """Parse the fields into a struct of variants, or return null if the text is not exactly one JSON object."""
    # Only a single JSON value is valid both as an object field and as the sole element of an array, so the
    # two wrappers together reject trailing content.
    schema = "document struct<{}>".format(
        ", ".join(f"{field.name}: variant" for field in fields)
    )
    parsed = F.from_json(
        F.concat(F.lit('{"document":'), text, F.lit("}")), schema, _STRICT_JSON_OPTIONS
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(is_single_value, parsed["document"])


def _cast_if_type(value: Column, data_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == data_type, value.try_cast(data_type))
