"""Analyses over the star view: shares, overruns, trends, rankings, cubes.

Every function takes the star view (and small reference lists) and returns
a DataFrame.  Each one first aggregates the facts with a ``groupBy`` -- Spark
combines partial sums map-side, so the shuffle carries one row per group per
task whatever the skew -- and only then applies windows, which therefore run
over bounded tables (sectors, departments, years), never over facts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.functions.numbers import TOTAL, total
from quipu.operators.dimensions import broadcast_if_small
from quipu.operators.quantiles import least_reached
from quipu.operators.ranking import pct_of, share_of_total
from quipu.plans.rules import GOV_LEVELS

ZONES = ("CAPITAL", "SELVA", "RESTO")
OTHER_ZONE = "RESTO"


def _zero_total() -> "F.Column":
    return F.lit(0).cast(TOTAL)


def with_zone(view: DataFrame, departments: DataFrame) -> DataFrame:
    """The fact's zone: that of the department equal to its own; 'RESTO' when
    the department is not in the reference list."""
    zones = broadcast_if_small(departments.select(F.col("department").alias("_dept"), "zone"))
    return (view.join(zones, view["department"] == zones["_dept"], "left")
            .withColumn("zone", F.coalesce("zone", F.lit(OTHER_ZONE))).drop("_dept"))


def _all_zones(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(z,) for z in ZONES], "zone string")


def zone_concentration(view: DataFrame, departments: DataFrame) -> DataFrame:
    spark = view.sparkSession
    sums = with_zone(view, departments).groupBy("zone").agg(total("approved_amount").alias("approved"))
    out = (_all_zones(spark).join(sums, "zone", "left")
           .withColumn("approved", F.coalesce("approved", _zero_total())))
    return share_of_total(out, "approved").select("zone", "approved", "pct")


def sector_share(view: DataFrame) -> DataFrame:
    sums = view.groupBy("sector").agg(total("approved_amount").alias("approved"))
    w = Window.orderBy(F.col("approved").desc(), F.col("sector").asc())
    return (share_of_total(sums, "approved")
            .withColumn("rank", F.row_number().over(w))
            .select("sector", "approved", "pct", "rank"))


def overrun_by_sector(view: DataFrame) -> DataFrame:
    """Per sector and overall (sector null) in one rollup."""
    sums = (view.rollup("sector")
            .agg(total("approved_amount").alias("approved"), total("updated_cost").alias("cost"),
                 F.grouping_id().alias("_g")))
    sums = (sums.withColumn("variance", (F.col("cost") - F.col("approved")).cast(TOTAL))
            .withColumn("pct", F.when(F.col("approved") > 0, pct_of("variance", "approved"))
                        .otherwise(F.lit(0.0))))
    w = Window.partitionBy("_g").orderBy(F.col("variance").desc(), F.col("sector").asc())
    return (sums.withColumn("rank", F.when(F.col("_g") == 0, F.row_number().over(w)))
            .select("sector", "approved", "cost", "variance", "pct",
                    F.col("rank").cast("int").alias("rank")))


def yearly_zone_totals(view: DataFrame, departments: DataFrame) -> DataFrame:
    return (with_zone(view, departments).groupBy("year", "zone")
            .agg(total("approved_amount").alias("approved")))


def peak_year_geography(view: DataFrame, departments: DataFrame) -> DataFrame:
    """Zone shares in the year of the largest approved sum (earliest on ties)
    against all earlier years together."""
    spark = view.sparkSession
    yz = yearly_zone_totals(view, departments)
    years = yz.groupBy("year").agg(F.sum("approved").alias("y_total"))
    peak = years.orderBy(F.col("y_total").desc(), F.col("year").asc()).limit(1) \
        .select(F.col("year").alias("peak_year"))
    peak_k = F.broadcast(peak.withColumn("_k", F.lit(1)))
    tagged = yz.withColumn("_k", F.lit(1)).join(peak_k, "_k").drop("_k")
    in_peak = F.col("year") == F.col("peak_year")
    before = F.col("year") < F.col("peak_year")
    per_zone = tagged.groupBy("peak_year", "zone").agg(
        F.sum(F.when(in_peak, F.col("approved"))).alias("peak_amt"),
        F.sum(F.when(before, F.col("approved"))).alias("prior_amt"))
    zones = _all_zones(spark).withColumn("_k", F.lit(1)).join(peak_k, "_k").drop("_k")
    out = zones.join(per_zone, ["peak_year", "zone"], "left")
    w = Window.partitionBy("peak_year")
    peak_total = F.sum("peak_amt").over(w)
    prior_total = F.sum("prior_amt").over(w)
    return out.select(
        "zone", F.col("peak_year").cast("int").alias("peak_year"),
        pct_of(F.coalesce("peak_amt", F.lit(0)), peak_total).alias("peak_pct"),
        pct_of(F.coalesce("prior_amt", F.lit(0)), prior_total).alias("prior_pct"))


def basic_sectors(sector_catalog: DataFrame) -> DataFrame:
    return sector_catalog.filter(F.col("basic_service")).select(F.col("sector").alias("_basic"))


def per_capita_investment(view: DataFrame, departments: DataFrame,
                          sector_catalog: DataFrame) -> DataFrame:
    basic = broadcast_if_small(basic_sectors(sector_catalog))
    sums = (view.join(basic, view["sector"] == basic["_basic"], "left_semi")
            .groupBy("department").agg(total("approved_amount").alias("approved")))
    out = departments.select("department", "population").join(sums, "department", "left")
    return out.select(
        "department", F.col("population").cast("bigint").alias("population"),
        F.coalesce("approved", _zero_total()).alias("approved"),
        F.when(F.col("population") != 0,
               F.coalesce("approved", _zero_total()).cast("double") / F.col("population"))
        .alias("per_capita"))


def capital_gap_by_year(view: DataFrame, departments: DataFrame) -> DataFrame:
    capital = broadcast_if_small(departments.filter(F.col("zone") == "CAPITAL")
                                 .select(F.col("department").alias("_cap")))
    tagged = view.join(capital, view["department"] == capital["_cap"], "left")
    yearly = tagged.groupBy("year").agg(
        F.coalesce(total(F.when(F.col("_cap").isNotNull(), F.col("approved_amount"))),
                   _zero_total()).alias("capital"),
        F.coalesce(total(F.when(F.col("_cap").isNull(), F.col("approved_amount"))),
                   _zero_total()).alias("rest"))
    gap = (F.col("capital") - F.col("rest")).cast(TOTAL)
    yearly = yearly.withColumn("gap", gap)
    prev = F.lag("gap").over(Window.orderBy("year"))
    return yearly.select("year", "capital", "rest", "gap",
                         (F.col("gap") - prev).cast(TOTAL).alias("change"))


def basic_services_share(view: DataFrame, departments: DataFrame,
                         sector_catalog: DataFrame) -> DataFrame:
    spark = view.sparkSession
    basic = broadcast_if_small(basic_sectors(sector_catalog))
    tagged = with_zone(view, departments).join(basic, F.col("sector") == basic["_basic"], "left")
    sums = tagged.groupBy("zone").agg(
        total("approved_amount").alias("approved"),
        total(F.when(F.col("_basic").isNotNull(), F.col("approved_amount"))).alias("basic"))
    out = _all_zones(spark).join(sums, "zone", "left")
    approved = F.coalesce("approved", _zero_total())
    basic_amt = F.coalesce("basic", _zero_total())
    return out.select("zone", approved.alias("approved"), basic_amt.alias("basic"),
                      pct_of(basic_amt, approved).alias("pct"))


def _lag_days(view: DataFrame) -> DataFrame:
    return (view.filter(F.col("approved_on").isNotNull())
            .withColumn("lag", F.datediff("approved_on", "registered_on")))


def days_to_approval(view: DataFrame) -> DataFrame:
    return _lag_days(view).groupBy("department").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lag").cast("double").alias("avg_days"),
        F.min("lag").cast("int").alias("min_days"), F.max("lag").cast("int").alias("max_days"))


def approval_lag_median(view: DataFrame) -> DataFrame:
    """Exact median per sector.  ``percentile`` keeps a value -> count map per
    group, bounded by the distinct lags (days), not by the fact count, and
    interpolates the two middle values when n is even."""
    return _lag_days(view).groupBy("sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("lag"), F.lit(0.5)).cast("double").alias("median_days"))


def investment_cube(view: DataFrame) -> DataFrame:
    """Every subtotal of (sector, department, gov_level); grouping_id has bit 4
    for sector, 2 for department and 1 for gov_level when left out."""
    return (view.cube("sector", "department", "gov_level")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.count(F.lit(1)).alias("facts"), total("approved_amount").alias("approved"),
                 total("updated_cost").alias("cost"))
            .withColumn("variance", (F.col("cost") - F.col("approved")).cast(TOTAL))
            .select("sector", "department", "gov_level", "grouping_id", "facts", "approved",
                    "cost", "variance"))


def level_by_department(view: DataFrame) -> DataFrame:
    names = dict(zip(GOV_LEVELS, ("nacional", "regional", "local", "otros")))
    wide = (view.groupBy("department").pivot("gov_level", list(GOV_LEVELS))
            .agg(total("approved_amount")))
    cols = [F.coalesce(F.col(f"`{lvl}`"), _zero_total()).alias(name) for lvl, name in names.items()]
    wide = wide.select("department", *cols)
    return wide.withColumn("total", sum((F.col(n) for n in names.values()), _zero_total())
                           .cast(TOTAL))


def monthly_registrations(view: DataFrame) -> DataFrame:
    return view.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("facts"), total("approved_amount").alias("approved"),
        total("updated_cost").alias("cost"))


def status_by_year(view: DataFrame) -> DataFrame:
    return view.groupBy("year", "status").agg(
        F.count(F.lit(1)).alias("facts"), total("approved_amount").alias("approved"))


def cost_per_beneficiary(view: DataFrame) -> DataFrame:
    return (view.filter(F.col("beneficiaries") != 0).groupBy("sector")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.sum("beneficiaries").cast("bigint").alias("beneficiaries"),
                 total("updated_cost").alias("cost"))
            .withColumn("cost_per_beneficiary",
                        F.col("cost").cast("double") / F.col("beneficiaries").cast("double")))


def yearly_growth(view: DataFrame) -> DataFrame:
    yearly = view.groupBy("year").agg(total("approved_amount").alias("approved"))
    prev = F.lag("approved").over(Window.orderBy("year"))
    out = yearly.withColumn("previous", prev)
    return out.select("year", "approved", "previous",
                      F.when(F.col("previous") != 0,
                             pct_of(F.col("approved") - F.col("previous"), "previous"))
                      .alias("growth_pct"))


def cumulative_amount_by_department(view: DataFrame) -> DataFrame:
    yearly = view.groupBy("department", "year").agg(total("approved_amount").alias("approved"))
    w = (Window.partitionBy("department").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return yearly.withColumn("cumulative", F.sum("approved").over(w).cast(TOTAL))


def department_rank_by_year(view: DataFrame) -> DataFrame:
    yearly = view.groupBy("year", "department").agg(total("approved_amount").alias("approved"))
    w = Window.partitionBy("year").orderBy(F.col("approved").desc())
    return yearly.withColumn("rank", F.rank().over(w).cast("int"))


def sector_concentration_hhi(view: DataFrame) -> DataFrame:
    per = view.groupBy("department", "sector").agg(total("approved_amount").alias("amt"))
    dept = per.groupBy("department").agg(
        F.sum("amt").cast(TOTAL).alias("approved"), F.count(F.lit(1)).alias("sectors"),
        F.collect_list("amt").alias("_amts"))
    # Sum of squared shares without a second join: the sector amounts of one
    # department are a bounded list (at most the number of sectors).
    share_sq = F.aggregate(
        "_amts", F.lit(0.0),
        lambda acc, a: acc + F.pow(a.cast("double") / F.col("approved").cast("double"), 2))
    return dept.select("department", "approved", "sectors",
                       F.when(F.col("approved") != 0, share_sq).alias("hhi"))


def top_overrun_projects(view: DataFrame, dim_project: DataFrame, k: int = 100) -> DataFrame:
    per = view.groupBy("project_code").agg(
        total("cost_variance").alias("variance"), F.count(F.lit(1)).alias("facts"))
    # orderBy + limit plans as a per-task top-k merged once (TakeOrderedAndProject).
    top = per.orderBy(F.col("variance").desc(), F.col("project_code").asc()).limit(k)
    names = dim_project.select("project_code", "project_name")
    ranked = top.join(names, "project_code", "left")
    w = Window.orderBy(F.col("variance").desc(), F.col("project_code").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "project_code",
                         "project_name", "facts", "variance")


def executing_unit_summary(view: DataFrame) -> DataFrame:
    return (view.groupBy("executing_unit")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.countDistinct("project_code").alias("projects"),
                 total("approved_amount").alias("approved"),
                 F.count(F.when(F.col("cost_variance") > 0, F.lit(1))).alias("overrun_facts"))
            .withColumn("overrun_pct", pct_of("overrun_facts", "facts")))


def flag_amount_outliers(view: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Facts above mean + ``sigmas`` population standard deviations of their
    sector.  The per-sector statistics are one small aggregate broadcast back
    to the facts, so a hot sector is never gathered into one task."""
    stats = view.groupBy(F.col("sector").alias("_s")).agg(
        F.avg(F.col("approved_amount").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("approved_amount").cast("double")).alias("_sd"))
    stats = broadcast_if_small(stats)
    amount = F.col("approved_amount").cast("double")
    return (view.join(stats, view["sector"] == stats["_s"], "inner")
            .filter((F.col("_sd") > 0) & (amount > F.col("_mean") + F.lit(sigmas) * F.col("_sd")))
            .select("fact_id", "project_code", "sector", "approved_amount",
                    ((amount - F.col("_mean")) / F.col("_sd")).alias("z")))


def approx_median_amount(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per sector; ``percentile_approx`` keeps a bounded
    sketch per group with a rank error of at most n / accuracy."""
    return view.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("approved_amount", 0.5, accuracy).cast("decimal(18,2)")
        .alias("median_amount"))


def approx_top_entities(view: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Entities holding at least ``min_share`` of all facts, in one pass: the
    per-entity counts combine map-side (the entity domain is bounded), so the
    shuffle carries one partial row per entity per task."""
    counts = view.groupBy("entity").agg(F.count(F.lit(1)).alias("facts"))
    w = Window.partitionBy()
    return (counts.withColumn("_all", F.sum("facts").over(w))
            .filter(F.col("facts") >= F.lit(min_share) * F.col("_all")).select("entity", "facts"))


def pareto_projects(view: DataFrame, share: float = 0.8, buckets_per_octave: int = 1024) -> DataFrame:
    """Least number of a department's largest facts whose amounts reach
    ``share`` of its total.

    A window over all facts of a department would put a department holding a
    fifth of the data in one task.  Instead amounts are first summed per
    (department, log-scale bucket) -- a bounded table -- to find the bucket in
    which the running total crosses the target; only that bucket is resolved
    exactly, per distinct amount (equal amounts never change the count).
    """
    amt = F.col("amt")
    bucket = F.when(amt > 0, F.floor(F.log2(amt.cast("double")) * buckets_per_octave)) \
        .otherwise(F.lit(-(1 << 40))).cast("bigint")
    facts = view.select("department", F.col("approved_amount").alias("amt")) \
        .withColumn("bucket", bucket)
    hist = facts.groupBy("department", "bucket").agg(
        F.count(F.lit(1)).alias("b_n"), F.sum("amt").cast(TOTAL).alias("b_sum"))
    dept_w = Window.partitionBy("department")
    down = dept_w.orderBy(F.col("bucket").desc())
    before = down.rowsBetween(Window.unboundedPreceding, -1)
    hist = (hist.withColumn("d_total", F.sum("b_sum").over(dept_w).cast(TOTAL))
            .withColumn("d_facts", F.sum("b_n").over(dept_w))
            .withColumn("target", (F.col("d_total") * F.lit(Decimal(str(share)))).cast("decimal(38,4)"))
            .withColumn("s_before", F.coalesce(F.sum("b_sum").over(before), F.lit(0)).cast(TOTAL))
            .withColumn("n_before", F.coalesce(F.sum("b_n").over(before), F.lit(0))))
    crossing = (hist.filter((F.col("s_before") < F.col("target"))
                            & (F.col("s_before") + F.col("b_sum") >= F.col("target")))
                .select("department", "bucket", "target", "s_before", "n_before"))
    # Exact resolution inside the crossing bucket, per distinct amount.
    inside = (facts.join(F.broadcast(crossing.select("department", "bucket")),
                         ["department", "bucket"], "left_semi")
              .groupBy("department", "amt").agg(F.count(F.lit(1)).alias("a_n")))
    inside = inside.join(F.broadcast(crossing), "department")
    by_amt = Window.partitionBy("department").orderBy(F.col("amt").desc())
    prior = by_amt.rowsBetween(Window.unboundedPreceding, -1)
    inside = (inside
              .withColumn("s_prev", F.col("s_before")
                          + F.coalesce(F.sum(F.col("amt") * F.col("a_n")).over(prior), F.lit(0)))
              .withColumn("n_prev", F.col("n_before")
                          + F.coalesce(F.sum("a_n").over(prior), F.lit(0))))
    # Facts of this amount still needed once the larger ones are counted.
    # Whole ten-thousandths divide without rounding.
    need = F.expr("(cast((target - s_prev) * 10000 as decimal(38,0)) + cast(amt * 10000 as decimal(38,0)) - 1)"
                  " div cast(amt * 10000 as decimal(38,0))")
    hit = (inside.filter((F.col("s_prev") < F.col("target"))
                         & (F.col("s_prev") + F.col("amt") * F.col("a_n") >= F.col("target")))
           .select("department", (F.col("n_prev") + need).cast("bigint").alias("k")))
    totals = hist.groupBy("department").agg(F.first("d_total").alias("d_total"),
                                             F.first("d_facts").alias("facts"))
    out = totals.join(hit, "department", "left")
    top = F.when(F.col("d_total") == 0, F.lit(0)).otherwise(F.col("k")).cast("bigint")
    return out.select("department", F.col("facts").cast("bigint").alias("facts"),
                      top.alias("top_facts"), pct_of(top, "facts").alias("top_pct"))


def reserve_adequacy(view: DataFrame, studies: DataFrame, enough: float = 0.8) -> DataFrame:
    """Overruns against the reserves that studies planned, by depth of study and kind of work.

    An overrun is a percentage of the approved amount.  ``reserve_needed`` is the
    least one that covers the part ``enough`` of a group's facts.  Amounts are
    divided as whole cents, so equal shares are equal numbers."""
    cents = lambda c: (F.col(c) * 100).cast("bigint").cast("double")
    facts = view.filter("approved_amount > 0").select(
        "project_code", "intervention_type", (100 * cents("cost_variance") / cents("approved_amount")).alias("overrun"))
    facts = facts.join(studies.select("project_code", "study_level", "contingency_pct"), "project_code", "left")
    planned = F.col("contingency_pct").isNotNull()
    keys = ["study_level", "intervention_type"]
    sums = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("facts"), F.count_if(F.col("overrun") > 0).alias("overrun_facts"),
        (F.lit(100.0) * F.count_if(planned & (F.col("overrun") <= F.col("contingency_pct")))
         / F.nullif(F.count_if(planned), F.lit(0))).alias("covered_pct"))
    needed = least_reached(facts, keys, "overrun", enough).withColumnsRenamed({k: f"_{k}" for k in keys})
    return sums.join(F.broadcast(needed), F.col("study_level").eqNullSafe(F.col("_study_level"))
                     & F.col("intervention_type").eqNullSafe(F.col("_intervention_type"))) \
        .select(*keys, "facts", "overrun_facts", "covered_pct", F.col("overrun").alias("reserve_needed"))
