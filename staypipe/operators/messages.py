"""Serialize rows to JSON message bodies and deserialize them.

Decoding is stricter than plain ``from_json``, which ignores content after the first object, coerces any value
to text for a string field, and keeps the earlier value when a duplicate key has the wrong type.
Flat bodies with correctly typed fields, nearly all in practice, take a fast path with a single parse.
Only the remaining bodies are checked for well-formedness and reparsed field by field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from staypipe.functions.numbers import finite_or_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_rejected",
}

# Variant types accepted for each supported field type.
_ACCEPTED_VARIANT_TYPES = {
    DoubleType(): ("BIGINT", "DECIMAL", "DOUBLE"),
    IntegerType(): ("BIGINT",),
    StringType(): ("STRING",),
}


def encode_bodies(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in the string column ``body``, omitting null and non-finite fields."""
    float_columns = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    )
    sanitized = df.withColumns(
        {name: finite_or_null(f"`{name}`") for name in float_columns}
    )
    options = {
        "ignoreNullFields": "true",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return sanitized.select(F.to_json(F.struct("*"), options).alias("body"))


def _is_single_json_object(text: Column) -> Column:
    """Check that ``text`` is a single well-formed JSON object with no trailing content.

    The text is parsed as the first element of an array, followed by a sentinel containing its hash. The sentinel
    is the second and last element only if the text is exactly one value; an input cannot forge its own hash.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    items = F.from_json(
        wrapped_json, "array<struct<_seal: bigint>>", _STRICT_JSON_OPTIONS
    )
    return text.rlike(r"\A\s*+\{") & (
        F.slice(items["_seal"], 2, 2) == F.array(sentinel)
    )


def _from_variant_sql(struct_column: str, field: StructField) -> str:
    """Build SQL that casts a variant field to its target type, or to null on a mismatch such as a quoted number."""
    value = f"{struct_column}.`{field.name}`"
    accepted_types = ", ".join(map(repr, _ACCEPTED_VARIANT_TYPES[field.dataType]))
    variant_type = f"substring_index(schema_of_variant({value}), '(', 1)"
    return f"CASE WHEN {variant_type} IN ({accepted_types}) THEN try_cast({value} AS {field.dataType.simpleString()}) END"


def decode_bodies(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON in ``body`` and add the fields of ``schema`` and a ``malformed`` flag.

    A body that is not exactly one UTF-8 JSON object is malformed, and all its fields are null. A missing or
    mistyped field is null without affecting the others. Unknown fields are ignored, and duplicate keys use
    the last value. Supported field types are double, 32-bit integer and string.
    """
    unsupported = [
        field.name for field in schema if field.dataType not in _ACCEPTED_VARIANT_TYPES
    ]
    if unsupported:
        raise ValueError(
            f"only double, int and string fields can be decoded, not {unsupported}"
        )
    numeric_types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.dataType != StringType()
    }
    typed_ddl = ", ".join(
        f"`{name}` {numeric_types.get(name, 'variant')}" for name in schema.names
    )
    variant_ddl = ", ".join(f"`{name}` variant" for name in schema.names)

    text = F.col("_text")
    needs_fallback = F.expr("NOT _settled")
    # If the only closing brace is the last character, nothing can follow the object.
    is_flat = "endswith(_text, '}') AND octet_length(substring_index(_text, '}', 1)) = octet_length(_text) - 1"
    parsed = (
        messages.withColumn("_text", F.expr("try_validate_utf8(CAST(body AS string))"))
        .withColumn(
            "_typed",
            F.from_json(text, f"{typed_ddl}, _rejected string", _STRICT_JSON_OPTIONS),
        )
        .withColumn(
            "_settled",
            F.expr(f"_typed IS NOT NULL AND _typed._rejected IS NULL AND {is_flat}"),
        )
        .withColumn(
            "_loose",
            F.when(
                needs_fallback & _is_single_json_object(text),
                F.from_json(text, variant_ddl, _STRICT_JSON_OPTIONS),
            ),
        )
    )

    def build_field_sql(field: StructField) -> str:
        fast_path_sql = (
            f"_typed.`{field.name}`"
            if field.name in numeric_types
            else _from_variant_sql("_typed", field)
        )
        return f"if(_settled, {fast_path_sql}, {_from_variant_sql('_loose', field)}) AS `{field.name}`"

    decoded_sql = f"struct({', '.join(map(build_field_sql, schema))}, NOT _settled AND _loose IS NULL AS malformed)"
    # Unpack with a generator so that predicate pushdown cannot duplicate the parsing in downstream filters.
    packed = parsed.withColumn("_decoded", F.expr(f"array({decoded_sql})"))
    return packed.select(*messages.columns, F.inline_outer("_decoded"))
