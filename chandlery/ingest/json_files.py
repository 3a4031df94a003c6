"""Strict, record-level JSON parsing.

Spark's built-in JSON reader coerces numbers to strings and discards a whole array over one bad
element. Parsing into variants preserves each value's type, so every record and field can be
validated independently.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from chandlery.functions.measures import only_if
from chandlery.functions.text import matches
from chandlery.ingest.boundaries import JsonElements
from chandlery.ingest.deliveries import FILE_COLUMNS, Deliveries
from chandlery.operators.joins import broadcast_if_small
from chandlery.session import set_conf_if_unset
from chandlery.sources.scratch import materialize

# Variant types accepted for each declared field type.
_ACCEPTED_TYPE_PATTERNS = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_ELEMENTS_PER_CHUNK = 4096


def read_elements(
    files: Deliveries, dataset: str, fields: Mapping[str, str], key: str
) -> DataFrame:
    """Parse a dataset's JSON files into records. See `Feed.read` for the output columns."""
    chunks_df = files.pieces(dataset, JsonElements())
    # An object with duplicate keys is still valid JSON; the last value is used.
    set_conf_if_unset(chunks_df.sparkSession, "spark.sql.variant.allowDuplicateKeys")
    is_complete = "coalesce(size(elements) = n_records, true) AND NOT too_long"
    is_valid = only_if("content IS NOT NULL", f"elements IS NOT NULL AND {is_complete}")
    explode_expr = (
        f"posexplode_outer({only_if('sound', 'elements')}) AS (index, element)"
    )
    validated_df = _with_elements(chunks_df).selectExpr("*", f"{is_valid} AS sound")
    elements_df = validated_df.selectExpr(*FILE_COLUMNS, "sound", "first", explode_expr)
    if not files.splits_files:
        # Casting costs more than parsing, so repartition first to spread large files over tasks.
        elements_df = elements_df.repartition(
            "file_id", F.expr(f"index DIV {_ELEMENTS_PER_CHUNK}")
        )

    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    )
    rejection_reason = f"""CASE
        WHEN NOT sound THEN 'invalid_json'
        WHEN index IS NULL OR record.{key} IS NOT NULL THEN NULL
        WHEN startswith(to_json(element), '{{') THEN 'missing_key'
        ELSE 'not_an_object'
    END"""
    records_df = (
        elements_df.selectExpr("*", f"{_cast_variant('element', schema)} AS record")
        .selectExpr("*", f"{rejection_reason} AS reason")
        .selectExpr(
            *FILE_COLUMNS,
            "sound",
            "int(first + index + 1) AS record_no",
            "record",
            "reason",
            "if(sound AND reason IS NOT NULL, coalesce(to_json(element), 'null'), NULL) AS raw",
        )
    )
    return _reject_invalid_files(records_df) if files.splits_files else records_df


def _reject_invalid_files(records_df: DataFrame) -> DataFrame:
    """Replace the records of any file that has an invalid chunk with a single rejection row."""
    records_df = materialize(records_df)
    invalid_df = materialize(records_df.filter("NOT sound").distinct())
    valid_df = records_df.join(
        broadcast_if_small(invalid_df.select("file_id")), "file_id", "left_anti"
    )
    return valid_df.unionByName(invalid_df)


def _with_elements(chunks_df: DataFrame) -> DataFrame:
    """Add `elements`: the items of a JSON array, a single object as one item, or else null.

    Each element is a separate variant, so Spark's variant size limit applies per element rather
    than per file. The parser ignores anything after the first value, so a checksum of the content
    is appended as a sentinel. The content is one complete value only if the sentinel parses next.
    """
    is_array = matches("content", r"^\s*\[")
    is_object = matches("content", r"^\s*\{")
    array_json = f"if({is_array}, content, concat('[', content, ']'))"
    wrapped_json = f"concat('[', {array_json}, ',[', xxhash64(content), ']]')"
    parse_expr = f"from_json({wrapped_json}, 'array<array<variant>>', {_STRICT_JSON_OPTIONS}) AS sealed"
    checksum_matches = (
        "try_variant_get(get(get(sealed, 1), 0), '$', 'bigint') = xxhash64(content)"
    )
    is_single_value = f"{is_array} OR {is_object} AND size(get(sealed, 0)) = 1"
    elements = only_if(f"{checksum_matches} AND ({is_single_value})", "get(sealed, 0)")
    return chunks_df.selectExpr("*", parse_expr).selectExpr(
        "*", f"{elements} AS elements"
    )


def _cast_variant(value: str, dtype: DataType) -> str:
    """Build SQL that recursively casts a variant to `dtype`; mismatched values become null."""
    if isinstance(dtype, StructType):
        field_exprs = (
            _cast_variant(f"try_variant_get({value}, '$.{field.name}')", field.dataType)
            + f" AS {field.name}"
            for field in dtype
        )
        return only_if(
            f"NOT is_variant_null({value})", f"struct({', '.join(field_exprs)})"
        )
    if isinstance(dtype, ArrayType):
        items = f"try_variant_get({value}, '$', 'array<variant>')"
        return f"transform({items}, item -> {_cast_variant('item', dtype.elementType)})"
    type_name = dtype.simpleString()
    is_accepted_type = matches(
        f"schema_of_variant({value})", _ACCEPTED_TYPE_PATTERNS[type_name]
    )
    return only_if(is_accepted_type, f"try_variant_get({value}, '$', '{type_name}')")
