"""Map, filter, unnest and aggregate with explicit error policies.

Each operator evaluates its expressions once in a projection that carries an
``__errors`` array (field, message), then applies the policy in the next step:

* FAIL: the task raises on the first failing row, so the job writes nothing;
* SKIP: failing rows leave the result and appear in the rejects table;
* NULL: the failing field is null and the row stays;
* KEEP (filter only): a row whose predicate cannot be decided stays.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from rowsmith.errors import Checked, Policy, as_checked, first_error, observed
from rowsmith.functions import documents as doc
from rowsmith.functions import exact
from rowsmith.functions.casts import to_boolean

ERRORS = "__errors"
_ERR_TYPE = "array<struct<field:string,message:string>>"


def _errors_column(checked: Mapping[str, Checked]) -> Column:
    if not checked:
        return F.array().cast(_ERR_TYPE)
    items = [
        F.when(c.error.isNotNull(), F.struct(F.lit(name).alias("field"), c.error.alias("message")))
        for name, c in checked.items()
    ]
    return F.array_compact(F.array(*items))


def fail_on_errors(df: DataFrame, what: str) -> DataFrame:
    """Make the job fail inside the task on the first row with errors.

    The check is folded into every output column, so it runs whatever later
    filters or projections the optimizer combines with it.
    """
    first = F.get(F.col(ERRORS), 0)
    boom = F.raise_error(F.concat(F.lit(what + ": field "), first["field"], F.lit(": "), first["message"]))
    bad = F.size(F.col(ERRORS)) > 0
    return df.select(*[F.when(bad, boom.cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c) for c in df.columns])


def map_checked(df: DataFrame, fields: Mapping[str, Column | Checked], keep: Sequence[str] = (), keep_original: bool = False) -> DataFrame:
    """The projection of ``map_fields`` before any policy: failing fields are null and listed in ``__errors``.

    Take the rejects from it with ``rejects``, and the result with ``apply_policy``.
    """
    checked = {k: as_checked(v) for k, v in fields.items()}
    passthrough = list(keep)
    if keep_original:
        passthrough += [c for c in df.columns if c not in fields and c not in passthrough]
    return df.select(
        *passthrough,
        *[c.value.alias(k) for k, c in checked.items()],
        _errors_column(checked).alias(ERRORS),
    )


def map_fields(df: DataFrame, fields: Mapping[str, Column | Checked], keep: Sequence[str] = (), keep_original: bool = False,
               on_error: Policy | str = Policy.FAIL) -> DataFrame:
    """Project ``fields`` (each sees the input row, never a sibling output) and apply the policy to rows where one fails.

    ``keep`` columns pass through first; with ``keep_original`` every input
    column whose name is not a target passes through ahead of the mapped ones.
    """
    return apply_policy(map_checked(df, fields, keep, keep_original), on_error, "map")


def apply_policy(df: DataFrame, on_error: Policy | str, what: str = "record") -> DataFrame:
    """Apply a policy to a frame carrying ``__errors`` and drop that column."""
    policy = Policy(on_error)
    if policy == Policy.FAIL:
        return fail_on_errors(df, what).drop(ERRORS)
    if policy == Policy.SKIP:
        return df.where(F.size(F.col(ERRORS)) == 0).drop(ERRORS)
    return df.drop(ERRORS)


def rejects(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per failing field: ``keys``, field, message."""
    return df.where(F.size(F.col(ERRORS)) > 0).select(
        *keys, F.inline(F.col(ERRORS))
    )


def filter_rows(df: DataFrame, predicate: Column | Checked, on_error: Policy | str = Policy.FAIL) -> DataFrame:
    """Keep rows whose predicate is true; the texts ``true`` and ``false`` count as booleans.

    A null predicate or one that errors is an error: FAIL aborts, SKIP drops
    the row and KEEP keeps it.  Adds ``__outcome``: 'passed', 'dropped' or
    'failed' before the policy, so counters can be taken with ``filter_counters``.
    """
    p = as_checked(predicate)
    if isinstance(df.select(p.value).schema[0].dataType, StringType):
        text = to_boolean(p.value)
        p = Checked(text.value, F.coalesce(p.error, text.error))
    outcome = (
        F.when(p.error.isNotNull() | p.value.isNull(), F.lit("failed"))
        .when(p.value, F.lit("passed"))
        .otherwise(F.lit("dropped"))
    )
    marked = df.withColumn("__outcome", outcome).withColumn(
        "__message", F.coalesce(p.error, F.lit("predicate is null or not a boolean"))
    )
    if Policy(on_error) == Policy.FAIL:
        # The raise lives in the outcome column itself: every consumer reads it,
        # so no optimizer reordering of later filters can skip the check.
        marked = marked.withColumn(
            "__outcome",
            F.when(F.col("__outcome") == "failed", F.raise_error(F.concat(F.lit("filter: "), F.col("__message"))))
            .otherwise(F.col("__outcome")),
        )
    return marked


def kept(marked: DataFrame, on_error: Policy | str) -> DataFrame:
    """Rows of a ``filter_rows`` result that the policy keeps."""
    policy = Policy(on_error)
    cond = F.col("__outcome") == "passed"
    if policy == Policy.KEEP:
        cond = cond | (F.col("__outcome") == "failed")
    return marked.where(cond).drop("__outcome", "__message")


def _filter_counts(on_error: Policy | str) -> dict[str, Column]:
    policy = Policy(on_error)
    o = F.col("__outcome")
    written = (o == "passed") | ((o == "failed") & F.lit(policy == Policy.KEEP))
    return {"processed": F.count(F.lit(1)), "passed": F.count_if(written), "dropped": F.count_if(~written), "failed": F.count_if(o == "failed")}


def filter_counters(marked: DataFrame, on_error: Policy | str) -> DataFrame:
    """processed, passed, dropped, failed for a ``filter_rows`` result, in one aggregation.

    ``passed`` counts rows written; ``dropped`` counts rows not written.
    """
    return marked.agg(*(count.alias(name) for name, count in _filter_counts(on_error).items()))


def observed_filter(marked: DataFrame, on_error: Policy | str) -> tuple[DataFrame, Observation]:
    """The counts of ``filter_counters``, taken while the job reads the rows (see ``errors.observed``)."""
    return observed(marked, **_filter_counts(on_error))


def unnest(df: DataFrame, column: str, as_: str, position: str | None = None,
           keep_original: bool = True, on_error: Policy | str = Policy.FAIL, is_list: Column | None = None) -> DataFrame:
    """One row per list element, null elements included.

    A null or empty list gives no rows.  ``is_list`` marks rows whose value is
    a list (for loosely typed input; a VARIANT column is checked
    automatically); a non-list is an error, and NULL gives one row with a
    null element.

    ``column`` may be a path through structs, such as ``user.items``: then only that list leaves its struct, and a struct that
    held nothing else goes with it.
    """
    if column not in df.columns and "." in column:
        inner = df.select(*(F.col(f"`{c}`") for c in df.columns), F.col(column).alias("__list"))
        root, *path = column.split(".")
        while path and len(df.select(".".join([root, *path[:-1]])).schema[0].dataType.fields) == 1:
            path.pop()
        inner = inner.withColumn(root, F.col(root).dropFields(".".join(path))) if path else inner.drop(root)
        return unnest(inner, "__list", as_, position, keep_original, on_error, is_list)
    raw = F.col(column)
    arr = raw
    if isinstance(df.schema[column].dataType, VariantType):
        arr = F.try_variant_get(raw, "$", "array<variant>")
        is_list = arr.isNotNull() | F.is_variant_null(raw)
    if is_list is not None:
        policy = Policy(on_error)
        bad = raw.isNotNull() & ~is_list
        if policy == Policy.FAIL:
            arr = F.when(bad, F.raise_error(F.lit(f"unnest: {column} is not a list"))).otherwise(arr)
        elif policy == Policy.SKIP:
            arr = F.when(~bad, arr)
        else:
            arr = F.when(bad, F.array(F.lit(None))).otherwise(arr)
    others = [c for c in df.columns if c != column and c != as_] if keep_original else []
    pos_name = position or "__pos"
    out = df.select(*others, F.posexplode(arr).alias(pos_name, as_))
    return out if position else out.drop("__pos")


def exact_sum(value: Column, places: int = 18) -> Column:
    """Exact sum of decimals that skips nulls, 0 when there are none; null if ``decimal(38, places)`` cannot hold it."""
    return exact.total(exact.split(value), places)


def exact_avg(value: Column, places: int = 10) -> Column:
    """Mean of non-null decimals, half-up at ``places``, null when there are none."""
    return exact.mean(exact.split(value), places)


def first_non_null(value: Column, order: Column) -> Column:
    """The value of the earliest row (by ``order``) whose value is not null."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def last_non_null(value: Column, order: Column) -> Column:
    """The value of the latest row (by ``order``) whose value is not null."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def _comparable(value: Column) -> tuple[Column, Column]:
    """The kind of a VARIANT value, null for a missing or null one, and a key that orders values of one kind."""
    written, is_time = doc.render_text(value), F.schema_of_variant(value).isin("TIMESTAMP", "TIMESTAMP_NTZ", "DATE")
    number = exact.number(F.when(doc.is_number(value), written)).value
    kind = F.when(doc.present_value(value), F.when(is_time, "time").when(number.isNotNull(), "number").when(doc.is_string(value), "text").otherwise("other"))
    time = F.when(is_time, F.try_variant_get(value, "$", "timestamp"))
    key = F.struct(number.alias("number"), time.alias("time"), written.alias("written"))
    return kind, F.when(kind.isNotNull() & (kind != "other"), key)


def _extreme(value: Column, end: Callable[[Column], Column]) -> Column:
    kind, key = _comparable(value)
    kinds = F.array_sort(F.collect_set(kind))  # at most four
    error = F.when(F.array_contains(kinds, "other"), F.lit("a value is no number, text or time")).when(
        F.size(kinds) > 1, F.concat(F.lit("values of several kinds: "), F.array_join(kinds, ", ")))
    return F.struct(F.when(error.isNull(), end(key)["written"]).alias("value"), error.alias("error"))


def smallest(value: Column) -> Column:
    """Aggregate: the smallest of loosely typed (VARIANT) values as a struct of its text, ``value``, and an ``error``.

    Numbers compare as numbers, texts as texts by code point, and times as times. A group that mixes these kinds, or holds a list, an object, a
    boolean or a number from 10^36 on, is an error. Missing and null values are left out; without others both fields are null.
    In ``aggregate``, name ``of_one_kind`` as the result's cast to let the policy decide.
    """
    return _extreme(value, F.min)


def largest(value: Column) -> Column:
    """Aggregate: the largest of loosely typed values; see ``smallest``."""
    return _extreme(value, F.max)


def of_one_kind(result: Column) -> Checked:
    """The text that ``smallest`` or ``largest`` found, or its error."""
    return Checked(result["value"], result["error"])


def _over_rows(inputs: Mapping[str, tuple[Callable[[Column], Column], Checked]], policy: Policy) -> dict[str, Column]:
    """Aggregates over checked row values, with a policy for rows whose value failed."""
    any_error = first_error(*[value.error for _, value in inputs.values()])
    found = {}
    for name, (function, value) in inputs.items():
        if policy == Policy.FAIL:
            boom = F.raise_error(F.concat(F.lit(f"aggregate: {name}: "), value.error))
            found[name] = function(F.when(value.failed(), boom).otherwise(value.value))
        elif policy == Policy.SKIP:
            found[name] = function(F.when(any_error.isNull(), value.value))
        else:
            found[name] = F.when(F.count(value.error) == 0, function(value.value))
    return found


def aggregate(df: DataFrame, group_by: Sequence[str], aggregates: Mapping[str, Column | tuple[Callable[[Column], Column], Checked]],
              result_casts: Mapping[str, Callable[[Column], Checked]] | None = None,
              on_error: Policy | str = Policy.FAIL, on_row_error: Policy | str = Policy.FAIL) -> DataFrame:
    """Group by key paths and compute aggregates; null and absent keys share a group.

    Each key column is named by its path text (``"user.id"`` gives a column
    literally named ``user.id``).  ``result_casts`` maps an aggregate name to a
    function from the finished value to a ``Checked`` value; on failure FAIL
    aborts, SKIP drops the whole group and NULL nulls that field.  Aggregation
    is partial (map-side) first, so a hot key never lands whole in one task.

    An aggregate is a column, or a pair of an aggregate function and the
    ``Checked`` row value it takes.  For rows whose value failed, ``on_row_error``
    decides: FAIL aborts, SKIP leaves the row out of every such pair while its
    group stays, and NULL nulls that aggregate for the group.
    """
    pairs = {n: a for n, a in aggregates.items() if isinstance(a, tuple)}
    aggregates = {**aggregates, **_over_rows(pairs, Policy(on_row_error))}
    keys = [F.col(k).alias(k) for k in group_by]
    grouped = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggregates.items()])
    if not result_casts:
        return grouped
    casted = {n: fn(F.col(f"`{n}`")) for n, fn in result_casts.items()}
    staged = grouped.select(
        *[F.col(f"`{c}`") for c in grouped.columns if c not in casted],
        *[c.value.alias(n) for n, c in casted.items()],
        _errors_column(casted).alias(ERRORS),
    ).select(*[F.col(f"`{c}`") for c in grouped.columns], ERRORS)
    return apply_policy(staged, on_error, "aggregate")


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``name`` = ``expr``, evaluated exactly once per row.

    The optimizer may copy an expensive expression into every place that uses
    its column (pushed-down filters, merged projections).  Producing the
    column from a one-row generator stops that: nothing is inlined into a
    generator's output, so a JSON parse or a regex runs once however often the
    column is used afterwards.
    """
    keep = [F.col(f"`{c}`") for c in df.columns if c != name]
    return df.select(*keep, F.inline(F.array(F.struct(expr.alias(name)))))
