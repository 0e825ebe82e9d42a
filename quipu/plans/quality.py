"""Data-quality reports over the consolidated and staged rows.

They answer where the source is dirty (copies, unparseable dates, place-name
conflicts, name variants, out-of-range values) so the load's choices can be
checked.  All are single-pass aggregations that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quipu.functions.dates import parse_dayfirst
from quipu.functions.numbers import total
from quipu.functions.text import fold_text, fold_text_exact, trim_text
from quipu.operators.dimensions import broadcast_if_small
from quipu.plans.rules import UNSPECIFIED


def profile_columns(rows: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    All columns are profiled in one pass: each row is exploded into
    (column, value) pairs, de-duplicated with a map-side partial aggregate,
    then counted per column.  Numbers are compared as numbers (-0.0 equals
    0.0), text raw; a text longer than 64 characters travels as its SHA-256
    digest, which keeps the count exact short of a hash collision.
    """
    names = rows.columns

    def as_text(c):
        f = rows.schema[c]
        col = F.col(f"`{c}`")
        if isinstance(f.dataType, NumericType):
            col = F.when(col == 0, F.lit(0)).otherwise(col)
        return col.cast("string")

    def key(c):
        # Long texts (descriptions of thousands of characters) are shuffled
        # as a SHA-256 digest in their own namespace; short values raw.
        v = as_text(c)
        return F.when(F.length(v) > 64, F.concat(F.lit("\u0000"), F.sha2(v, 256))).otherwise(v)

    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), key(c).alias("v"))
                                for i, c in enumerate(names)]))
    distinct = (rows.select(pairs.alias("p")).select("p.i", "p.v")
                .filter(F.col("v").isNotNull()).distinct()
                .groupBy("i").agg(F.count(F.lit(1)).alias("distinct_values")))
    nulls = rows.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n{i}")
                       for i, c in enumerate(names)])
    long_nulls = nulls.select("rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(names)])).alias("x")).select("rows", "x.*")
    return (long_nulls.join(distinct, "i", "left")
            .select("column_name", "rows", "nulls",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def duplicate_source_rows(rows: DataFrame) -> DataFrame:
    """Workbook rows delivered more than once."""
    return (rows.groupBy("src_file", "src_row")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("project_code").alias("project_code"))
            .filter(F.col("copies") > 1))


def date_parse_failures(rows: DataFrame) -> DataFrame:
    reg = parse_dayfirst("registered_on")
    appr = parse_dayfirst("approved_on")
    return rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(reg.isNull(), 1)).alias("registered_invalid"),
        F.count(F.when(F.col("approved_on").isNull(), 1)).alias("approved_missing"),
        F.count(F.when(F.col("approved_on").isNotNull() & appr.isNull(), 1)).alias("approved_invalid"))


def quarantine_rejected_rows(rows: DataFrame) -> DataFrame:
    """Every consolidated row that yields no fact, with the reason."""
    reason = (F.when(F.col("project_code").isNull(), F.lit("missing_code"))
              .when(parse_dayfirst("registered_on").isNull(), F.lit("invalid_registration_date")))
    return (rows.select("src_file", "src_row", "project_code", "registered_on",
                        reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def geo_code_conflicts(staged: DataFrame, dim_location: DataFrame) -> DataFrame:
    triple = F.struct("department", "province", "district")
    per = staged.groupBy("geo_code").agg(F.countDistinct(triple).alias("variants"),
                                         F.count(F.lit(1)).alias("rows"))
    kept = broadcast_if_small(dim_location.select(
        "geo_code", F.col("department").alias("kept_department"),
        F.col("province").alias("kept_province"), F.col("district").alias("kept_district")))
    return per.filter(F.col("variants") > 1).join(kept, "geo_code", "left")


def entity_name_variants(staged: DataFrame) -> DataFrame:
    """Entities equal up to case and accents.  Rows are counted per entity
    first, so the exact fold runs once per distinct entity, not per row."""
    per_entity = staged.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
    folded = per_entity.withColumn("folded", fold_text_exact("entity"))
    return (folded.groupBy("folded").agg(F.count(F.lit(1)).alias("variants"),
                                         F.sum("n").cast("bigint").alias("rows"))
            .filter(F.col("variants") >= 2))


# Declared widths (characters) and ranges of the mart columns; 0 = unlimited.
TEXT_WIDTHS = {"sector": 150, "entity": 250, "executing_unit": 250, "status": 50,
               "department": 100, "province": 100, "district": 100, "project_name": 0}
NUMERIC_LIMITS = {"beneficiaries": 2147483647, "approved_amount": "9999999999999999.99",
                  "updated_cost": "9999999999999999.99"}


def check_limits(staged: DataFrame) -> DataFrame:
    """Cleaned values longer than their column width or beyond their range."""
    from decimal import Decimal
    aggs, specs = [], []
    for i, (c, width) in enumerate(TEXT_WIDTHS.items()):
        cond = (F.length(c) > width) if width else F.lit(False)
        aggs.append(F.count(F.when(cond, 1)).alias(f"v{i}"))
        specs.append((c, "max_length", Decimal(width)))
    base = len(specs)
    for j, (c, limit) in enumerate(NUMERIC_LIMITS.items()):
        lim = Decimal(str(limit))
        cond = F.abs(F.col(c).cast("decimal(38,2)")) > F.lit(lim).cast("decimal(38,2)")
        aggs.append(F.count(F.when(cond, 1)).alias(f"v{base + j}"))
        specs.append((c, "numeric_range", lim))
    counts = staged.agg(*aggs)
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                 F.lit(lim).cast("decimal(20,2)").alias("limit"),
                 F.col(f"v{k}").cast("bigint").alias("violations"))
        for k, (c, rule, lim) in enumerate(specs)])).alias("x")).select("x.*")


def multiregional_projects(dated: DataFrame) -> DataFrame:
    """Projects whose fact rows carry more than one own department."""
    return (dated.groupBy("project_code")
            .agg(F.countDistinct("department").alias("departments"),
                 F.count(F.lit(1)).alias("facts"), total("approved_amount").alias("approved"))
            .filter(F.col("departments") > 1))


def approx_distinct_projects(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct project count per own department."""
    return staged.groupBy("department").agg(
        F.approx_count_distinct("project_code", rsd).cast("bigint").alias("projects"))


def category_distribution(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact count and share per member of status, level and type; members
    without facts are kept.  One pass over the fact for all three."""
    parts = [("status", "status_id", "dim_status", "status"),
             ("gov_level", "gov_level_id", "dim_gov_level", "gov_level"),
             ("intervention_type", "intervention_type_id", "dim_intervention_type",
              "intervention_type")]
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(idc).alias("member_id"))
                                for d, idc, _, _ in parts]))
    counts = (fact.select(pairs.alias("p")).select("p.*")
              .groupBy("dimension", "member_id").agg(F.count(F.lit(1)).alias("facts")))
    members = None
    for d, idc, table, label in parts:
        m = dims[table].select(F.lit(d).alias("dimension"), F.col(label).alias("member"),
                               F.col(idc).alias("member_id"))
        members = m if members is None else members.unionByName(m)
    out = members.join(counts, ["dimension", "member_id"], "left") \
        .withColumn("facts", F.coalesce("facts", F.lit(0)).cast("bigint"))
    # Every fact carries one member of each dimension, so a dimension's counts
    # sum to the fact count.
    out = out.withColumn("_all", F.sum("facts").over(Window.partitionBy("dimension")))
    return out.select("dimension", "member", "member_id", "facts",
                      F.when(F.col("_all") > 0, F.lit(100.0) * F.col("facts") / F.col("_all"))
                      .alias("pct"))


def department_components(staged: DataFrame) -> DataFrame:
    """Departments linked, directly or through others, by shared projects."""
    from quipu.operators.components import connected_components, star_edges
    depts = staged.select(F.col("department").alias("vertex")).distinct()
    edges = star_edges(staged, "project_code", "department")
    comp = connected_components(depts, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("department"), "component", "size")


def repair_locations(facts: DataFrame, dim_location: DataFrame, departments: DataFrame) -> DataFrame:
    """Facts that the mart books in a wrong department or under a mistyped geo code, put right.

    ``facts`` are dated staged rows with their ids and own place names.  A code is
    sound if it begins with the number of the fact's own department.  Any other code
    gives way to the one that most sound facts of the same district carry, the least
    of equally common ones; it is null where no sound fact names that district, or
    where the province or district isn't known.  Facts of no listed department are
    left out.  Sound facts are counted by place before any join, so a district with
    many facts is one row.
    """
    known = (departments.groupBy(fold_text(trim_text("department")).alias("_department"))
             .agg(F.min_by(F.struct("dept_code", F.col("department").alias("name")), "dept_code").alias("_own")))
    places = ["_department", "_province", "_district"]
    placed = facts.select("fact_id", "geo_code", *[fold_text(p[1:]).alias(p) for p in places]) \
        .join(F.broadcast(known), "_department")
    sound = F.coalesce(F.floor(F.col("geo_code") / 10000) == F.col("_own.dept_code"), F.lit(False))
    placed = placed.withColumn("_sound", sound)

    unnamed = [UNSPECIFIED, "NAN"]
    usual = (placed.filter(F.col("_sound") & ~F.col("_province").isin(unnamed) & ~F.col("_district").isin(unnamed))
             .groupBy(*places, "geo_code").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*places).agg(F.max_by("geo_code", F.struct("n", -F.col("geo_code"))).alias("_usual")))
    booked = dim_location.select("geo_code", F.col("department").alias("mart_department"))
    found = placed.join(broadcast_if_small(booked), "geo_code", "left") \
        .filter(~F.col("_sound") | ~F.col("mart_department").eqNullSafe(F.col("_own.name")))
    return found.join(broadcast_if_small(usual), places, "left").select(
        "fact_id", "geo_code", F.when(F.col("_sound"), F.col("geo_code")).otherwise(F.col("_usual")).alias("right_geo_code"),
        "mart_department", F.col("_own.name").alias("department"))
