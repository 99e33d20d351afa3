"""Row images carried as JSON text, and the declared ``user_info`` table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The declared columns of the user table, in declaration order (all strings).
USER_INFO_COLUMNS = (
    "id", "login_name", "nick_name", "passwd", "name", "phone_num", "email",
    "head_img", "user_level", "birthday", "gender", "create_time",
    "operate_time", "status",
)


def string_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object and ends with it (never null)."""
    return F.coalesce(F.json_object_keys(_col(text)).isNotNull() & _col(text).rlike(r"\}\s*\z"), F.lit(False))


def is_json_null(text: Column | str) -> Column:
    return F.coalesce(F.trim(_col(text)) == F.lit("null"), F.lit(False))


def image_struct(text: Column | str, columns=USER_INFO_COLUMNS) -> Column:
    """Struct of the declared columns as strings, null unless the text is a JSON object.

    JSON strings keep their exact text, numbers and booleans become their JSON
    text, nested values their JSON text; absent fields and JSON nulls are null,
    undeclared fields are dropped.
    """
    text = _col(text)
    return F.when(is_json_object(text), F.from_json(text, string_schema(columns)))


def image_fields(text: Column | str) -> Column:
    """Map from every field of a JSON object, declared or not, to its text; the last of repeated fields counts.

    Strings keep their exact text, other values are compact JSON (numbers without trailing zeros), and JSON nulls are null.
    """
    fields = F.from_json(_col(text), "map<string,string>")
    keys = F.map_keys(fields)
    last = F.filter(F.map_entries(fields), lambda e, i: F.array_position(F.slice(keys, i + 2, F.size(keys)), e["key"]) == 0)
    once = F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(fields)
    return F.when(is_json_object(text), once)


def image_map(image: Column | str, columns=USER_INFO_COLUMNS) -> Column:
    """Map from every declared column name to its value; null for a null image."""
    image = _col(image)
    pairs = [x for c in columns for x in (F.lit(c), image[c])]
    return F.when(image.isNotNull(), F.create_map(*pairs))


def row_json(image: Column | str) -> Column:
    """Compact JSON of a row struct in column order, null fields kept."""
    return F.to_json(_col(image), {"ignoreNullFields": "false"})


def rows_equal(a: Column, b: Column, columns=USER_INFO_COLUMNS) -> Column:
    """Null-safe equality of two row structs on the declared columns."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & a[c].eqNullSafe(b[c])
    return cond


def printed_values(image: Column | str, columns=USER_INFO_COLUMNS) -> Column:
    """Values joined by ', ' with null printed as ``null``, as a retract line shows them."""
    image = _col(image)
    return F.array_join(F.array(*[image[c] for c in columns]), ", ", "null")
