"""Walking JSON documents held as VARIANT values.

A document is parsed once with ``try_parse_json``; every path below is a
``try_variant_get`` so nothing throws inside a task.  Walk helpers follow the
document-path rules used by reshaping jobs: at each step a value may be a list
or a single object, lists are walked in order and flattened, and missing
branches vanish.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

_AFTER = "end of document"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text) -> Column:
    """Parse JSON text to a VARIANT; null when the text is null, malformed, or goes on after the value.

    Spark's parser stops after the first value, so the text is read as the first
    of two list elements; the second one is only reached if the text is one value.
    """
    both = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_AFTER}"]')))
    whole = F.filter(F.array(both), lambda v: F.try_variant_get(v, "$[1]", "string") == _AFTER)
    return F.try_variant_get(F.get(whole, 0), "$[0]", "variant")


def key_path(*keys: str) -> str:
    """A variant path selecting nested object keys, spaces allowed."""
    return "$" + "".join('["%s"]' % k.replace('"', '\\"') for k in keys)


def get(v: Column, *keys: str) -> Column:
    """The VARIANT at an object path; SQL null when any step is missing."""
    if not keys:
        return v
    return F.try_variant_get(v, key_path(*keys), "variant")


def render_text(v: Column) -> Column:
    """Any leaf rendered as text (numbers as written, booleans as words)."""
    return F.try_variant_get(v, "$", "string")


def is_number(v: Column) -> Column:
    """The value is a JSON number."""
    return F.schema_of_variant(v).rlike(_NUMBER_KINDS)


def is_string(v: Column) -> Column:
    """The value is a JSON string."""
    return F.schema_of_variant(v) == "STRING"


def is_json_null(v: Column) -> Column:
    """The value is present and JSON null."""
    return F.is_variant_null(v)


def as_list(v: Column) -> Column:
    """``array<variant>`` when the value is a JSON list, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_list(v: Column) -> Column:
    """The value is a JSON list."""
    return as_list(v).isNotNull()


def is_object(v: Column) -> Column:
    """The value is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def items(v: Column) -> Column:
    """A list as itself, a single object as a one-element list, anything else empty."""
    return F.coalesce(
        as_list(v),
        F.when(is_object(v), F.array(v)),
        F.array().cast("array<variant>"),
    )


def kind(v: Column) -> Column:
    """'missing', 'null', 'list', 'object', 'string', 'number' or 'boolean'."""
    sch = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(sch.startswith("ARRAY"), F.lit("list"))
        .when(sch.startswith("OBJECT"), F.lit("object"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def walk(v: Column, *keys: str) -> Column:
    """Flattening path walk: ``items(v)``, then for each key the items under it.

    ``walk(doc, "Account", "Order", "Product")`` gives every product reached,
    in document order, whether each level is a list or a single object.
    """
    def step(key: str):
        return lambda e: items(get(e, key))

    level = items(v)
    for k in keys:
        level = F.flatten(F.transform(level, step(k)))
    return level


def without(v: Column, *keys: str) -> Column:
    """An object without the field at a key path; every other field stays.  All steps on the way must be objects."""
    fields = F.try_variant_get(v, "$", "map<string,variant>")
    others = F.map_filter(fields, lambda name, _: name != keys[0])
    if len(keys) > 1:
        inner = without(get(v, keys[0]), *keys[1:])
        others = F.map_concat(others, F.create_map(F.lit(keys[0]), inner))
    return F.to_variant_object(others)


def with_field(v: Column, name: str, value: Column) -> Column:
    """An object whose field ``name`` is ``value`` (a VARIANT; null gives JSON null). All other fields stay as they are, absent ones absent."""
    others = F.map_filter(F.try_variant_get(v, "$", "map<string,variant>"), lambda key, _: key != name)
    return F.to_variant_object(F.map_concat(others, F.create_map(F.lit(name), F.coalesce(value, F.parse_json(F.lit("null"))))))


def numeric_leaf(v: Column) -> Column:
    """A JSON number or string as text, null for other kinds."""
    return F.when(is_number(v) | is_string(v), render_text(v))


def number_as_double(v: Column) -> Column:
    """A JSON number as a double, null for other kinds."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def whole_number(v: Column) -> Column:
    """A JSON number with no fractional part as a bigint, null otherwise."""
    d = F.try_variant_get(v, "$", "decimal(38,18)")
    return F.when(is_number(v) & (d == F.floor(d)), d.try_cast("bigint"))


def number_or_numeric_text(v: Column, decimal_type: str = "decimal(38,18)") -> Column:
    """A JSON number, or a JSON string holding numeric text, as a decimal."""
    from rowsmith.functions.casts import NUMERIC_TEXT

    from rowsmith.functions.casts import to_decimal

    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(is_number(v), F.try_variant_get(v, "$", decimal_type))
        .when(is_string(v) & s.rlike(NUMERIC_TEXT), to_decimal(s, decimal_type).value)
    )


def to_json_text(v: Column) -> Column:
    """The value as JSON text; a JSON null gives 'null'."""
    return F.to_json(v)


def present_value(v: Column) -> Column:
    """The value is there and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def path_outcome(v: Column, *keys: str) -> Column:
    """How a key path resolves: 'value', 'null', 'absent' or 'error'.

    'null' when the leaf or any parent is present and JSON null; 'absent' when
    a key is missing; 'error' when a key is read from something that is not an
    object.  Every prefix is checked, since a plain lookup gives SQL null in
    all three non-value cases.
    """
    outcome = None
    for i in range(len(keys)):
        parent = get(v, *keys[:i])
        step = (
            F.when(parent.isNull(), F.lit("absent"))
            .when(F.is_variant_null(parent), F.lit("null"))
            .when(~is_object(parent), F.lit("error"))
            .when(get(parent, keys[i]).isNull(), F.lit("absent"))
        )
        outcome = step if outcome is None else F.coalesce(outcome, step)
    leaf = get(v, *keys)
    final = F.when(F.is_variant_null(leaf), F.lit("null")).otherwise(F.lit("value"))
    return final if outcome is None else F.coalesce(outcome, final)


def field(v: Column, *keys: str, required: bool = True):
    """A record field (a key path) as a checked value.

    A missing key is an error when the field is required ('Missing required
    field: a.b') and null when optional; a present JSON null, or a null parent,
    gives SQL null either way; reading a key from a non-object is an error.
    """
    from rowsmith.errors import Checked

    outcome = path_outcome(v, *keys)
    name = ".".join(keys)
    value = F.when(outcome == "value", get(v, *keys))
    error = F.when(outcome == "error", F.lit(f"Not an object on the path to {name}"))
    if required:
        error = F.when(outcome == "absent", F.lit(f"Missing required field: {name}")).otherwise(error)
    return Checked(value, error)
