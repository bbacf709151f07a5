"""Parse text columns into typed columns with Spark's regex functions.

One match per line: the compiled pattern is wrapped as
``^(?s:.*?)(?:P)(?s:.*)$`` and ``regexp_replace`` packs all groups of the
leftmost match into one delimited string, which ``split`` turns into an array.
Lines that happen to contain the delimiter take an exact slower path with one
``regexp_extract`` per group, so results never depend on the data's bytes.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.patterns import CompiledPattern, compile_pattern, merge_patterns

_DELIM = "\u0001"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _compiled(p, definitions=None, named_only=True) -> CompiledPattern:
    return p if isinstance(p, CompiledPattern) else compile_pattern(p, definitions, named_only)


def with_groups(df: DataFrame, text, pattern, name: str = "__parts", prefilter: str | None = None,
                definitions=None, named_only: bool = True, only_if: Column | None = None) -> DataFrame:
    """Add ``name``: ``array<string>`` of every group of the leftmost match, null when none.

    Groups that did not take part give empty text.  ``prefilter`` is a literal
    every matching line must contain; other lines skip the regex entirely, as
    do lines where ``only_if`` is false.  The match runs once per line: the packed string and the array are built in
    separate projections, and a projection whose column is reused is never
    inlined by the optimizer.
    """
    cp = _compiled(pattern, definitions, named_only)
    text = _col(text)
    n = cp.group_count
    anchored = "^(?s:.*?)(?:" + cp.regex + ")(?s:.*)$"
    replacement = _DELIM + _DELIM.join("$%d" % i for i in range(1, n + 1))
    staged = df.withColumn("__text", text)
    t = F.col("__text")
    has_delim = F.instr(t, _DELIM) > 0
    wanted = t.contains(prefilter) if prefilter is not None else F.lit(True)
    if only_if is not None:
        wanted = wanted & only_if
    staged = staged.withColumn("__packed", F.when(~has_delim & wanted, F.regexp_replace(t, anchored, replacement)))
    packed = F.col("__packed")
    fast = F.when(F.startswith(packed, F.lit(_DELIM)), F.split(F.substring(packed, 2, 1 << 30), _DELIM, -1))
    slow = F.when(has_delim & wanted & t.rlike(cp.regex),
                  F.array(*[F.regexp_extract(t, cp.regex, i) for i in range(1, n + 1)]))
    return staged.withColumn(name, F.coalesce(fast, slow)).drop("__text", "__packed")


ISO_DURATION = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?\z"


def iso_duration(value: Column) -> Column:
    """An ISO-8601 day-time duration (``P1DT2H3M4.5S``) as an interval; null when malformed."""
    def part(i: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(value, ISO_DURATION, i), F.lit("")), F.lit("0"))

    ok = value.rlike(ISO_DURATION) & (value != "P") & ~value.endswith("T")
    return F.when(ok, F.make_dt_interval(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                         part(4).cast("decimal(18,6)")))


def _typed(value: Column, type_name: str, name: str, strict: bool) -> Column:
    """Convert a capture; with ``strict`` a capture that does not convert fails the job."""
    if type_name == "string":
        return value
    typed = iso_duration(value) if type_name.startswith("interval") else value.try_cast(type_name)
    if not strict:
        return typed
    return F.when(value.isNotNull() & typed.isNull(),
                  F.raise_error(F.concat(F.lit(f"capture {name} is not a {type_name}: "), value)).cast(type_name)
                  ).otherwise(typed)


def capture_struct(parts: Column, cp: CompiledPattern, keep_empty: bool = False, strict: bool = True) -> Column:
    """A struct with one field per capture name from a ``with_groups`` array.

    A repeated name takes the first group that captured text.  Empty captures
    become null unless ``keep_empty`` (kept empty text stays text only for
    string captures).  A typed capture that does not convert fails the job
    unless ``strict`` is off, when it becomes null.
    """
    cols = []
    for name in cp.names():
        groups = [f.group for f in cp.fields if f.name == name]
        type_name = next(f.type for f in cp.fields if f.name == name)
        vals = [F.get(parts, g - 1) for g in groups]
        if keep_empty:
            v = F.coalesce(*[F.nullif(x, F.lit("")) for x in vals], vals[0]) if len(vals) > 1 else vals[0]
        else:
            v = F.coalesce(*[F.nullif(x, F.lit("")) for x in vals]) if len(vals) > 1 else F.nullif(vals[0], F.lit(""))
        cols.append(_typed(v, type_name, name, strict).alias(name))
    return F.when(parts.isNotNull(), F.struct(*cols))


def parse_column(df: DataFrame, column: str, pattern, into: str, definitions=None,
                 named_only: bool = True, keep_empty: bool = False, prefilter: str | None = None,
                 text: Column | None = None, strict: bool = True) -> DataFrame:
    """Add ``into``: a struct of captures, null where the line does not match.  Keeps every row."""
    cp = _compiled(pattern, definitions, named_only)
    src = F.col(column) if text is None else text
    return (
        with_groups(df, src, cp, "__parts", prefilter)
        .withColumn(into, capture_struct(F.col("__parts"), cp, keep_empty, strict))
        .drop("__parts")
    )


def _rows_where(df: DataFrame, keep: Sequence[str], struct_col: str, cond: Column, names: Sequence[str]) -> DataFrame:
    """Rows whose ``cond`` holds, one column per struct field.

    The rows are produced by a generator rather than a filter, so the
    optimizer cannot push the condition below the projection that matched
    the line (which would evaluate the regex again).
    """
    gen = df.select(*keep, F.explode(F.when(cond, F.array(F.col(struct_col)))).alias("__row"))
    return gen.select(*keep, *[F.col("__row")[n].alias(n) for n in names])


def parse_lines(df: DataFrame, column: str, pattern, definitions=None, named_only: bool = True,
                keep_empty: bool = False, keep: Sequence[str] = (), prefilter: str | None = None,
                text: Column | None = None) -> DataFrame:
    """One row per line that matches and keeps at least one capture, one column per capture."""
    cp = _compiled(pattern, definitions, named_only)
    parsed = parse_column(df, column, cp, "__cap", keep_empty=keep_empty, prefilter=prefilter, text=text)
    names = cp.names()
    any_capture = F.lit(False)
    for n in names:
        any_capture = any_capture | F.col("__cap")[n].isNotNull()
    return _rows_where(parsed, keep, "__cap", F.col("__cap").isNotNull() & any_capture, names)


def first_match(df: DataFrame, column: str, patterns: Sequence, labels: Sequence[str] | None = None,
                definitions=None, keep: Sequence[str] = (), label_column: str = "format",
                keep_empty: bool = False, needs: Sequence[str | None] | None = None) -> DataFrame:
    """Try patterns in order; the first that matches a line wins.  Unmatched lines are dropped.

    ``needs`` may give, for each pattern, a text that all its lines hold; other lines skip it. The output has the union of all capture names; fields of other patterns are null.
    """
    cps = [_compiled(p, definitions) for p in patterns]
    labels = list(labels) if labels else [str(i) for i in range(len(cps))]
    names: list[str] = []
    for cp in cps:
        for n in cp.names():
            if n not in names:
                names.append(n)
    out = df
    unmatched = F.lit(True)
    for i, cp in enumerate(cps):
        out = with_groups(out, F.col(column), cp, f"__p{i}", prefilter=needs[i] if needs else None, only_if=unmatched if i else None)
        unmatched = unmatched & F.col(f"__p{i}").isNull()
    which = None
    for i in range(len(cps)):
        cond = F.col(f"__p{i}").isNotNull()
        which = F.when(cond, F.lit(i)) if which is None else which.when(cond, F.lit(i))
    structs = [capture_struct(F.col(f"__p{i}"), cp, keep_empty) for i, cp in enumerate(cps)]
    fields = [F.element_at(F.array(*[F.lit(lb) for lb in labels]), F.col("__which") + 1).alias(label_column)]
    for n in names:
        expr = None
        for i, cp in enumerate(cps):
            if n in cp.names():
                v = structs[i][n]
                expr = F.when(F.col("__which") == i, v) if expr is None else expr.when(F.col("__which") == i, v)
        fields.append(expr.alias(n))
    merged = out.withColumn("__which", which).select(*keep, "__which", F.struct(*fields).alias("__m"))
    return _rows_where(merged, keep, "__m", F.col("__which").isNotNull(), [label_column, *names])


def merge_matches(df: DataFrame, column: str, patterns: Sequence, definitions=None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Apply every pattern, in one pass over the line, and merge the captures; a later pattern wins on a shared name.

    Lines where no pattern captures anything are dropped.
    """
    compiled = [_compiled(p, definitions) for p in patterns]
    names = list(dict.fromkeys(name for cp in compiled for name in cp.names()))
    return parse_lines(df, column, merge_patterns(compiled), keep=keep).select(*keep, *names)
