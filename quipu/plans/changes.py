"""Changes that the registry recorded after its workbooks were exported.

A change concerns a workbook row.  It may set a new status or cost and may
withdraw the row, which a later change can take back.  A row's changes count in
the order of their time, then of their number; the order in which they arrived
and repeated deliveries don't matter.  Every job here rests on that order:

* ``latest`` keeps, for each row, the last value of each kind with its place in
  that order.  It is a plain maximum, so it combines before the shuffle, copies
  alter nothing, and the results of several deliveries merge by the same maximum.
* ``history`` follows each row from state to state.
* ``timeline`` sums what each month changed, then adds the months up, instead of
  looking at every fact again for every month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quipu.functions.numbers import TOTAL, to_money
from quipu.functions.text import trim_text
from quipu.operators.ranking import pct_of

ROW = ("src_file", "src_row")
WITHDRAWAL = "BAJA"
_STATE = ("status", "updated_cost", "action")


def clean_changes(changes: DataFrame) -> DataFrame:
    """Changes with status and cost cleaned as those of workbook rows."""
    return changes.select("change_id", *ROW, "changed_at", "received_at", "action",
                          trim_text("status").alias("status"), to_money("updated_cost").alias("updated_cost"))


def _last(name: str) -> Column:
    """The last value of a kind, after the place of its change in the order; null if no change has one."""
    return F.max(F.when(F.col(name).isNotNull(), F.struct("changed_at", "change_id", name))).alias(name)


def latest(changes: DataFrame, *earlier: DataFrame) -> DataFrame:
    """For each row that changed, the last status, cost and action and when each was set.

    ``earlier`` are results of this function over other deliveries."""
    states = changes.groupBy(*ROW).agg(*map(_last, _STATE))
    for other in earlier:
        states = states.unionByName(other)
    return states.groupBy(*ROW).agg(*[F.max(c).alias(c) for c in _STATE]) if earlier else states


def _running(name: str, steps) -> Column:
    return F.last(name, ignorenulls=True).over(steps.rowsBetween(Window.unboundedPreceding, 0))


def _followed(rows: DataFrame, changes: DataFrame, time: Column, carried: list[str]) -> DataFrame:
    """States of each row: one as exported (``at`` is null), then one after the changes of each ``time``.

    All changes of one time are one step, so a row has no more steps than there
    are times, however often it changed."""
    steps = changes.groupBy(*ROW, time.alias("at")).agg(*map(_last, _STATE)).select(
        *ROW, "at", *[F.col(f"{c}.{c}").alias(c) for c in _STATE])
    first = rows.select(*ROW, F.lit(None).cast(steps.schema["at"].dataType).alias("at"), "status", "updated_cost",
                        F.lit("").alias("action"), *carried, F.lit(True).alias("known"))
    order = Window.partitionBy(*ROW).orderBy(F.asc_nulls_first("at"))
    return (first.unionByName(steps, allowMissingColumns=True)
            .select(*ROW, "at", *[_running(c, order).alias(c) for c in (*_STATE, *carried, "known")])
            .filter("known").drop("known")
            .withColumn("withdrawn", F.col("action") == WITHDRAWAL).drop("action"))


def history(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state that each row has had, with the time span in which it held.

    A withdrawn row has no state.  Versions start at 1 with the row as exported."""
    rows = staged.select(*ROW, "project_code", "status", "updated_cost").dropDuplicates([*ROW])
    order = Window.partitionBy(*ROW).orderBy(F.asc_nulls_first("at"))
    state = F.when(~F.col("withdrawn"), F.struct("status", "updated_cost"))
    states = (_followed(rows, clean_changes(changes), F.col("changed_at"), ["project_code"])
              .withColumn("state", state)
              .withColumn("differs", F.col("at").isNull() | ~F.col("state").eqNullSafe(F.lag("state").over(order)))
              .filter("differs").withColumn("until", F.lead("at").over(order)).filter("state IS NOT NULL"))
    return states.select(*ROW, F.row_number().over(order).cast("int").alias("version"), "project_code", "status",
                         "updated_cost", F.col("at").alias("valid_from"), F.col("until").alias("valid_to"))


def timeline(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Facts, approved amount and cost of each sector at the end of each month of the changes.

    ``facts`` has one row per fact with its source row.  Only rows that changed
    are followed; the others enter once, with the totals."""
    measures = ("facts", "approved", "cost")
    changes = clean_changes(changes)
    month = F.trunc("changed_at", "month")
    rows = facts.groupBy(*ROW).agg(F.first("sector").alias("sector"), F.first("status").alias("status"),
                                   F.first("updated_cost").alias("updated_cost"), F.count(F.lit(1)).alias("copies"),
                                   F.first("approved_amount").alias("approved_amount"))
    changed = rows.join(changes.select(*ROW).distinct(), [*ROW], "left_semi")
    order = Window.partitionBy(*ROW).orderBy(F.asc_nulls_first("at"))
    here = (~F.col("withdrawn")).cast("int") * F.col("copies")
    steps = _followed(changed, changes, month, ["sector", "copies", "approved_amount"]).select(
        *ROW, "at", "sector", here.alias("facts"), (here * F.col("approved_amount")).cast(TOTAL).alias("approved"),
        (here * F.col("updated_cost")).cast(TOTAL).alias("cost"))
    moved = steps.select("at", "sector", *[(F.col(m) - F.lag(m).over(order)).alias(m) for m in measures]) \
        .filter("at IS NOT NULL").groupBy("sector", F.col("at").alias("month")).agg(*[F.sum(m).alias(m) for m in measures])

    span = changes.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    months = span.filter("first IS NOT NULL").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    start = facts.groupBy("sector").agg(F.count(F.lit(1)).alias("facts"), F.sum("approved_amount").alias("approved"),
                                        F.sum("updated_cost").alias("cost"))
    # Each sector gets every month: its totals as exported stand in the first.
    grid = start.select("sector").join(F.broadcast(months.agg(F.collect_list("month").alias("months"))), F.lit(True)) \
        .select("sector", F.explode("months").alias("month"))
    first = start.join(F.broadcast(span.select(F.col("first").alias("month")).filter("month IS NOT NULL")), F.lit(True))
    by_month = Window.partitionBy("sector").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = (grid.unionByName(moved, allowMissingColumns=True).unionByName(first)
            .groupBy("sector", "month").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
            .select("month", "sector", *[F.sum(m).over(by_month).alias(m) for m in measures]).filter("facts > 0"))
    return sums.select(
        "month", "sector", F.col("facts").cast("bigint").alias("facts"), F.col("approved").cast(TOTAL).alias("approved"),
        F.col("cost").cast(TOTAL).alias("cost"),
        F.when(F.col("approved") > 0, pct_of(F.col("cost") - F.col("approved"), "approved")).otherwise(F.lit(0.0)).alias("overrun_pct"))
