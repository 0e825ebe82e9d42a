"""Dashboard requests: filter options, headline KPIs and the six charts.

A saved request filters the star view by four member lists and a date range.
All saved requests are answered together: the request table (bounded, its
size checked) is broadcast and joined to the view with the request's
predicate, and the charts come from one aggregate over (request, panel,
member) that combines map-side.  No request is answered by a driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quipu.functions.formatting import format_count, format_millions, format_signed_pct
from quipu.functions.numbers import TOTAL
from quipu.operators.dimensions import broadcast_if_small
from quipu.operators.ranking import pct_of

FILTERS = ("sector", "gov_level", "status", "entity")
_LISTS = {"sector": "sectors", "gov_level": "gov_levels", "status": "statuses",
          "entity": "entities"}


def filter_options(view: DataFrame) -> DataFrame:
    """Sorted distinct values of the four filter columns and the date bounds."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("filter"), F.col(c).alias("value"))
                                for c in FILTERS]))
    values = (view.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull())
              .distinct())
    w = Window.partitionBy("filter").orderBy("value")
    members = values.select("filter", "value", F.row_number().over(w).cast("int").alias("position"),
                            F.lit(None).cast("date").alias("date"))
    bounds = view.agg(F.min("registered_on").alias("lo"), F.max("registered_on").alias("hi"))
    dates = bounds.select(F.explode(F.array(
        F.struct(F.lit("min").alias("value"), F.lit(1).alias("position"), F.col("lo").alias("date")),
        F.struct(F.lit("max").alias("value"), F.lit(2).alias("position"), F.col("hi").alias("date")),
    )).alias("d")).select(F.lit("date").alias("filter"), "d.value", "d.position", "d.date")
    return members.unionByName(dates)


def summarise(view: DataFrame) -> DataFrame:
    """Sums of the facts by everything that a request filters or groups by.

    Its rows grow with the days, members and places, not with the facts, and
    every panel can be answered from them.
    """
    return view.groupBy(*FILTERS, "intervention_type", "department", "registered_on").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("approved_amount").alias("approved_amount"),
        F.sum("updated_cost").alias("updated_cost"), F.sum("beneficiaries").alias("beneficiaries"))


def selection_predicate(view_cols: dict[str, Column], sel: dict[str, Column]) -> Column:
    """True when a view row passes a request: each non-empty list contains the
    row's value (exact), and the date range applies only if both ends are set."""
    cond = F.lit(True)
    for c, lst in _LISTS.items():
        values = sel[lst]
        cond = cond & (values.isNull() | (F.size(values) == 0)
                       | F.coalesce(F.array_contains(values, view_cols[c]), F.lit(False)))
    start, end = sel["start_date"], sel["end_date"]
    reg = view_cols["registered_on"]
    cond = cond & (start.isNull() | end.isNull() | ((reg >= start) & (reg <= end)))
    return cond


def matched_rows(view: DataFrame, selections: DataFrame) -> DataFrame:
    """(selection_id, sums) for every group of view rows that each request matches.

    ``view`` holds facts, which are summed first, or the rows of ``summarise``."""
    if "facts" not in view.columns:
        view = summarise(view)
    sel = broadcast_if_small(selections.select(
        "selection_id", *_LISTS.values(), "start_date", "end_date"), max_rows=10_000)
    cond = selection_predicate({c: view[c] for c in (*FILTERS, "registered_on")},
                               {c: sel[c] for c in (*_LISTS.values(), "start_date", "end_date")})
    return view.join(sel, cond, "inner").select("selection_id", *[c for c in view.columns])


def kpis(view: DataFrame, selections: DataFrame) -> DataFrame:
    sums = matched_rows(view, selections).groupBy("selection_id").agg(
        F.sum("facts").alias("facts"), F.sum("approved_amount").cast(TOTAL).alias("approved"),
        F.sum("updated_cost").cast(TOTAL).alias("cost"),
        F.sum("beneficiaries").cast("bigint").alias("beneficiaries"))
    out = selections.select("selection_id").join(sums, "selection_id", "left")
    zero = F.lit(0)
    out = out.select(
        "selection_id", F.coalesce("facts", zero).cast("bigint").alias("facts"),
        F.coalesce("approved", zero.cast(TOTAL)).alias("approved"),
        F.coalesce("cost", zero.cast(TOTAL)).alias("cost"),
        F.coalesce("beneficiaries", zero).cast("bigint").alias("beneficiaries"))
    out = out.withColumn("variation_pct", F.when(
        F.col("approved") > 0, pct_of(F.col("cost") - F.col("approved"), "approved"))
        .otherwise(F.lit(0.0)))
    return out.select(
        "*", format_count("facts").alias("facts_label"),
        format_millions("approved").alias("approved_label"),
        format_millions("cost").alias("cost_label"),
        format_count("beneficiaries").alias("beneficiaries_label"),
        format_signed_pct("variation_pct").alias("variation_label"))


def charts(view: DataFrame, selections: DataFrame, top: int = 10) -> DataFrame:
    """The six chart tables of every request, long form
    (selection_id, panel, member, rank, value, value2)."""
    m = matched_rows(view, selections)
    keys = F.explode(F.array(
        F.struct(F.lit("level").alias("g"), F.col("gov_level").alias("member")),
        F.struct(F.lit("year").alias("g"), F.year("registered_on").cast("string").alias("member")),
        F.struct(F.lit("sector").alias("g"), F.col("sector").alias("member")),
        F.struct(F.lit("type").alias("g"), F.col("intervention_type").alias("member")),
        F.struct(F.lit("dept").alias("g"), F.col("department").alias("member"))))
    agg = (m.select("selection_id", keys.alias("k"), "facts", "approved_amount", "updated_cost",
                    "beneficiaries")
           .groupBy("selection_id", "k.g", "k.member")
           .agg(F.sum("facts").alias("n"), F.sum("approved_amount").alias("approved"),
                F.sum("updated_cost").alias("cost"), F.sum("beneficiaries").alias("benef")))
    d = lambda c: F.col(c).cast("double")
    agg = agg.withColumn("_level_total", F.sum(F.when(F.col("g") == "level", F.col("approved")))
                         .over(Window.partitionBy("selection_id")))
    level_total = F.col("_level_total")
    panels = agg.select("selection_id", "g", "member", F.explode(F.array(
        F.when(F.col("g") == "level", F.struct(
            F.lit("level").alias("panel"), d("approved").alias("value"),
            pct_of(F.col("approved"), level_total).alias("value2"))),
        F.when(F.col("g") == "year", F.struct(
            F.lit("year").alias("panel"), d("approved").alias("value"), d("cost").alias("value2"))),
        F.when(F.col("g") == "sector", F.struct(
            F.lit("top_sector").alias("panel"), d("approved").alias("value"),
            F.lit(None).cast("double").alias("value2"))),
        F.when(F.col("g") == "type", F.struct(
            F.lit("top_type").alias("panel"), d("n").alias("value"),
            F.lit(None).cast("double").alias("value2"))),
        F.when(F.col("g") == "dept", F.struct(
            F.lit("top_dept_beneficiaries").alias("panel"), d("benef").alias("value"),
            F.lit(None).cast("double").alias("value2"))),
        F.when(F.col("g") == "dept", F.struct(
            F.lit("top_dept_amount").alias("panel"), d("approved").alias("value"),
            F.lit(None).cast("double").alias("value2"))),
    )).alias("p")).filter(F.col("p").isNotNull()).select("selection_id", "member", "p.*")
    ranked_by_member = F.col("panel").isin("level", "year")
    w_member = Window.partitionBy("selection_id", "panel").orderBy("member")
    w_value = Window.partitionBy("selection_id", "panel").orderBy(F.col("value").desc(),
                                                                    F.col("member").asc())
    rank = F.when(ranked_by_member, F.row_number().over(w_member)) \
        .otherwise(F.row_number().over(w_value))
    out = panels.withColumn("rank", rank.cast("int"))
    out = out.filter(ranked_by_member | (F.col("rank") <= top))
    return out.select("selection_id", "panel", "member", "rank", "value", "value2")


# ----------------------------------------------- the unfiltered dashboard
def kpi_totals(view: DataFrame) -> DataFrame:
    """Fact count and the three sums over the whole view (zeros when empty),
    with the cost variation (a ratio of sums, 0 unless approved > 0)."""
    sums = view.agg(F.count(F.lit(1)).alias("facts"),
                    F.coalesce(F.sum("approved_amount"), F.lit(0)).cast(TOTAL).alias("approved"),
                    F.coalesce(F.sum("updated_cost"), F.lit(0)).cast(TOTAL).alias("cost"),
                    F.coalesce(F.sum("beneficiaries"), F.lit(0)).cast("bigint").alias("beneficiaries"))
    return sums.withColumn("variation_pct", F.when(
        F.col("approved") > 0, pct_of(F.col("cost") - F.col("approved"), "approved"))
        .otherwise(F.lit(0.0)))


def amount_by_level(view: DataFrame) -> DataFrame:
    """Approved amount per government level present, with its share of the
    total (the donut chart)."""
    sums = view.groupBy("gov_level").agg(F.sum("approved_amount").cast(TOTAL).alias("approved"))
    total = F.sum("approved").over(Window.partitionBy())
    return sums.withColumn("pct", pct_of(F.col("approved"), total))


def yearly_evolution(view: DataFrame) -> DataFrame:
    """Approved amount and updated cost per registration year present."""
    return view.groupBy("year").agg(F.sum("approved_amount").cast(TOTAL).alias("approved"),
                                    F.sum("updated_cost").cast(TOTAL).alias("cost"))


def date_bounds(view: DataFrame) -> DataFrame:
    """Earliest and latest registration date (also the default range)."""
    return view.agg(F.min("registered_on").alias("min_date"), F.max("registered_on").alias("max_date"))


def top_members(view: DataFrame, by: str, measure: str, k: int = 10, count: bool = False) -> DataFrame:
    """The ``k`` members of ``by`` with the largest sum of ``measure`` (or
    fact count), ties by ascending member; ranked 1..k.  The aggregate is
    bounded by the member domain; the top-k is a per-task top-k merged once."""
    value = F.count(F.lit(1)) if count else F.sum(measure)
    sums = view.groupBy(by).agg(value.alias("value"))
    top = sums.orderBy(F.col("value").desc(), F.col(by).asc()).limit(k)
    w = Window.orderBy(F.col("value").desc(), F.col(by).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), by,
                      F.col("value").alias(measure if not count else "facts"))


def panels(view: DataFrame, selections: DataFrame) -> DataFrame:
    """Every panel of every request in one long table: the KPI cards (panel
    'kpi', member = KPI name) followed by the six charts."""
    k = kpis(view, selections)
    cards = k.select("selection_id", F.explode(F.array(
        *[F.struct(F.lit(name).alias("member"), F.col(name).cast("double").alias("value"))
          for name in ("facts", "approved", "cost", "beneficiaries", "variation_pct")])).alias("c"))
    cards = cards.select("selection_id", F.lit("kpi").alias("panel"), "c.member",
                         F.lit(None).cast("int").alias("rank"), "c.value",
                         F.lit(None).cast("double").alias("value2"))
    return cards.unionByName(charts(view, selections))


SELECTION_SCHEMA = ("selection_id bigint, sectors array<string>, gov_levels array<string>, "
                    "statuses array<string>, entities array<string>, start_date date, end_date date")


def answer(view: DataFrame, **filters) -> DataFrame:
    """One interactive request as one table: the KPIs with their labels, then the charts."""
    k, c = request(view, **filters)
    labels = {"facts": "facts_label", "approved": "approved_label", "cost": "cost_label",
              "beneficiaries": "beneficiaries_label", "variation_pct": "variation_label"}
    cards = k.select(F.explode(F.array(*[
        F.struct(F.lit("kpi").alias("panel"), F.lit(name).alias("member"), F.lit(None).cast("int").alias("rank"),
                 F.col(name).cast("double").alias("value"), F.lit(None).cast("double").alias("value2"),
                 F.col(label).alias("label")) for name, label in labels.items()])).alias("card")).select("card.*")
    return cards.unionByName(c.drop("selection_id").withColumn("label", F.lit(None).cast("string")))


def request(view: DataFrame, sectors=None, gov_levels=None, statuses=None, entities=None,
            start_date=None, end_date=None, selection_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """One interactive request given as filter values: (kpis, charts)."""
    sel = view.sparkSession.createDataFrame(
        [(selection_id, sectors, gov_levels, statuses, entities, start_date, end_date)],
        SELECTION_SCHEMA)
    return kpis(view, sel), charts(view, sel)
