"""Checked values, error policies and job results.

Spark cannot catch an exception for a single row, so a fallible expression is
modelled as two columns: the value (never throws, null on failure) and an error
message (null when the row is fine).  Operators turn the error column into a
policy decision: abort the job, drop the row, null the field or keep the row.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import Enum
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowsmith.sources.work import run_folder


class Policy(str, Enum):
    """What to do with a row whose expression failed."""

    FAIL = "FAIL"
    SKIP = "SKIP"
    NULL = "NULL"
    KEEP = "KEEP"


class RecordError(RuntimeError):
    """Raised on the driver when a FAIL policy meets a failing row."""


@dataclass(frozen=True)
class Checked:
    """A value column paired with a nullable error-message column."""

    value: Column
    error: Column

    @staticmethod
    def ok(value: Column) -> "Checked":
        return Checked(value, F.lit(None).cast("string"))

    def map(self, fn: Callable[[Column], Column]) -> "Checked":
        return Checked(fn(self.value), self.error)

    def failed(self) -> Column:
        return self.error.isNotNull()


def first_error(*errors: Column) -> Column:
    """The first non-null error message among ``errors``."""
    if not errors:
        return F.lit(None).cast("string")
    if len(errors) == 1:
        return errors[0]
    return F.coalesce(*errors)


def as_checked(c: Column | Checked) -> Checked:
    """A Checked value as is, or a plain Column with no error."""
    return c if isinstance(c, Checked) else Checked.ok(c)


def observed(df: DataFrame, **counts: Column) -> tuple[DataFrame, Observation]:
    """``df``, and the aggregates ``counts`` over its rows, taken while a job reads them.

    They cost no second read. Give them to the ``JobResult`` whose result is made from the returned frame. If an executor is lost and
    Spark repeats finished work of an earlier stage, its rows are counted again; the rows themselves are not repeated.
    """
    seen = Observation()
    return df.observe(seen, *(count.alias(name) for name, count in counts.items())), seen


@dataclass
class JobResult:
    """The outputs of one job run.

    ``result`` is the main table.  ``rejects`` holds rows set aside by a policy,
    with the reason.  Counters are either ``seen`` while the result is computed (see ``observed``), or
    a table of one row, ``counter_frame``.  ``extras`` carries further named outputs (paths of stored steps, side tables).
    """

    result: DataFrame
    rejects: DataFrame | None = None
    counter_frame: DataFrame | None = None
    extras: dict = field(default_factory=dict)
    seen: Observation | None = None
    _computed: bool = False

    def counters(self) -> dict:
        """The run's counters as a dict, empty when the job has none. The result is computed for them if it was not written yet."""
        if self.seen is not None:
            if not self._computed:
                self.result.write.format("noop").mode("overwrite").save()
                self._computed = True
            return self.seen.get
        if self.counter_frame is None:
            return {}
        row = self.counter_frame.first()
        return row.asDict() if row is not None else {}

    def _write_counters(self, writer: Callable[[DataFrame, str], None]) -> None:
        if self.seen is not None:
            counts = self.counters()
            literals = (F.lit(value).alias(name) for name, value in counts.items())
            writer(self.result.sparkSession.range(1).select(*literals), "counters")
        elif self.counter_frame is not None:
            writer(self.counter_frame, "counters")

    def with_side_outputs(self, job: str) -> DataFrame:
        """Store rejects, counters and further tables in a new run folder of ``job``; return the main result.

        A result whose counters are taken along the way is stored there too, and read from there.
        """
        spark, folder = self.result.sparkSession, run_folder(self.result.sparkSession, job)

        def store(table: DataFrame, name: str) -> None:
            table.write.parquet(f"{folder}/{name}")

        for name, table in {"rejects": self.rejects, **self.extras}.items():
            if isinstance(table, DataFrame):
                store(table, name)
        result = self.result
        if self.seen is not None:
            store(result, "result")
            self._computed = True
            result = spark.read.schema(result.schema).parquet(f"{folder}/result")
        self._write_counters(store)
        return result

    def write(self, folder: str, fmt: str = "parquet") -> dict:
        """Write ``result`` and ``rejects`` under ``folder`` (which must not exist yet); return the counters.

        The counters are also written, as a one-row table in ``folder/counters``.
        """
        def save(table: DataFrame, name: str) -> None:
            table.write.format(fmt).mode("errorifexists").save(f"{folder}/{name}")

        save(self.result, "result")
        self._computed = True
        if self.rejects is not None:
            save(self.rejects, "rejects")
        self._write_counters(save)
        return self.counters()


def raise_on_first_failure(df: DataFrame, error_col: str, order_col: str, what: str) -> None:
    """Fail the job on the driver when any row carries an error.

    Only the smallest failing ``order_col`` is brought back: one row, found with a
    distributed ``min`` rather than a collect.
    """
    bad = (
        df.where(F.col(error_col).isNotNull())
        .select(F.min(F.struct(F.col(order_col).alias("k"), F.col(error_col).alias("e"))).alias("m"))
        .first()
    )
    if bad is not None and bad["m"] is not None:
        raise RecordError(f"{what}: record {bad['m']['k']} failed: {bad['m']['e']}")
