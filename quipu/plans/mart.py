"""The investment star schema: nine dimensions, the fact table, the audit log
and the denormalised star view, all built from the staged rows.

Plan shape at scale:

* The staged rows are persisted once; every dimension and the fact read them.
* The four text dimensions come out of one shuffle (``dims_from_distinct``),
  the date dimension out of another; they are bounded domains (sectors,
  entities, units, statuses, days), so each is numbered in one task.
* Location and project keep the attributes of their first row with a
  ``min(struct)`` aggregate, which combines map-side, so a hot key costs one
  partial row per task before the shuffle.
* Fact and project ids follow source order through per-block row numbers plus
  block offsets (``ids_in_source_order``); no global sort in one task.
* Bounded dimensions are broadcast to the fact after their row count is
  checked; the project dimension grows with the data and is broadcast only
  while it is under the bound, otherwise joined by a shuffle on project_code
  (AQE splits a hot code's partition).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.functions.dates import calendar_parts
from quipu.functions.numbers import cost_variance
from quipu.operators.dimensions import (BROADCAST_MAX_ROWS, dim_from_list,
                                        dims_from_distinct, list_id, lookup)
from quipu.operators.keys import ids_in_source_order, ids_in_value_order, keep_first
from quipu.plans.rules import GOV_LEVELS, INTERVENTION_TYPES
from quipu.plans.schema import MART_SCHEMAS, MART_TABLES
from quipu.plans.staging import clean_source

# Parameters of a load: the audit log records one run time and one user.
DEFAULT_RUN_TIME = dt.datetime(2024, 9, 30, 0, 0, 0)
DEFAULT_USER = "etl"

_TEXT_DIMS = {"sector": "dim_sector", "entity": "dim_entity",
              "executing_unit": "dim_executing_unit", "status": "dim_status"}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared schema of mart table ``table``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in MART_SCHEMAS[table].fields])


@dataclass
class StarSchema:
    """Lazily built mart over one set of staged rows.

    ``staged`` is persisted on first use; the small dimensions are persisted
    too so their sizes are known before they are broadcast.
    """

    spark: SparkSession
    staged_rows: DataFrame
    run_time: dt.datetime = DEFAULT_RUN_TIME
    user: str = DEFAULT_USER
    broadcast_max_rows: int = BROADCAST_MAX_ROWS
    _persisted: list = field(default_factory=list)
    _row_counts: dict = field(default_factory=dict)

    @classmethod
    def from_rows(cls, spark: SparkSession, rows: DataFrame, **kw) -> "StarSchema":
        return cls(spark, clean_source(rows), **kw)

    def _keep(self, df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
        df = df.persist(level)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        """Drop every persisted block of this build."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # ----------------------------------------------------------------- stage
    @cached_property
    def staged(self) -> DataFrame:
        return self._keep(self.staged_rows)

    @cached_property
    def dated(self) -> DataFrame:
        """Staged rows that become facts: those with a registration date."""
        return self.staged.filter(F.col("registered_on").isNotNull())

    # ------------------------------------------------------------ dimensions
    @cached_property
    def _text_dims(self) -> DataFrame:
        return self._keep(dims_from_distinct(self.staged, _TEXT_DIMS))

    def _text_dim(self, column: str) -> DataFrame:
        table = _TEXT_DIMS[column]
        return conform(self._text_dims.filter(F.col("dimension") == table)
                       .select(F.col("id").alias(f"{column}_id"), F.col("value").alias(column)),
                       table)

    @cached_property
    def dim_sector(self) -> DataFrame:
        return self._text_dim("sector")

    @cached_property
    def dim_entity(self) -> DataFrame:
        return self._text_dim("entity")

    @cached_property
    def dim_executing_unit(self) -> DataFrame:
        return self._text_dim("executing_unit")

    @cached_property
    def dim_status(self) -> DataFrame:
        return self._text_dim("status")

    @cached_property
    def dim_date(self) -> DataFrame:
        dates = (self.staged.select(F.explode(F.array("registered_on", "approved_on")).alias("date"))
                 .filter(F.col("date").isNotNull()).distinct())
        numbered = ids_in_value_order(dates, "date_id", ["date"])
        return self._keep(conform(numbered.select("date_id", "date", *calendar_parts("date")),
                                  "dim_date"))

    @cached_property
    def dim_location(self) -> DataFrame:
        first = keep_first(self.staged.filter(F.col("geo_code").isNotNull()), "geo_code",
                           ["department", "province", "district"])
        # Geo codes are a bounded domain (the country's districts): numbered
        # in one task, in the order of their first rows.
        numbered = ids_in_value_order(first, "location_id", ["src_file", "src_row"])
        return self._keep(conform(numbered, "dim_location"))

    @cached_property
    def first_project_rows(self) -> DataFrame:
        """The first row of each project.  Numbering reads them three times, so
        they are kept, on disk, instead of being sorted out anew each time."""
        return self._keep(keep_first(self.staged, "project_code", ["project_name"]), StorageLevel.DISK_ONLY)

    @cached_property
    def dim_project(self) -> DataFrame:
        return self._keep(conform(ids_in_source_order(self.first_project_rows, "project_id"), "dim_project"))

    @cached_property
    def dim_gov_level(self) -> DataFrame:
        return dim_from_list(self.spark, GOV_LEVELS, "gov_level_id", "gov_level")

    @cached_property
    def dim_intervention_type(self) -> DataFrame:
        return dim_from_list(self.spark, INTERVENTION_TYPES, "intervention_type_id",
                             "intervention_type")

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MART_TABLES[:9]}

    @cached_property
    def _text_dim_rows(self) -> dict[str, int]:
        """Row counts of the four text dimensions, in one job."""
        counts = {r["dimension"]: r["n"] for r in
                  self._text_dims.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}
        return {table: int(counts.get(table, 0)) for table in _TEXT_DIMS.values()}

    def dimension_rows(self, table: str) -> int:
        """Row count of one dimension (persisted, so counted once)."""
        if table in self._row_counts:
            return self._row_counts[table]
        if table in _TEXT_DIMS.values():
            n = self._text_dim_rows[table]
        elif table == "dim_gov_level":
            n = len(GOV_LEVELS)
        elif table == "dim_intervention_type":
            n = len(INTERVENTION_TYPES)
        else:
            n = getattr(self, table).count()
        self._row_counts[table] = n
        return n

    def _broadcastable(self, table: str) -> bool:
        """Broadcast a dimension only when its counted size is within bound."""
        return self.dimension_rows(table) <= self.broadcast_max_rows

    # ------------------------------------------------------------------ fact
    @cached_property
    def numbered(self) -> DataFrame:
        """Dated staged rows with ``fact_id`` in (src_file, src_row) order;
        persisted, as the fact, the audit log and the view all read it.  The
        long project names stay behind: only the project dimension has them."""
        return self._keep(ids_in_source_order(self.dated.drop("project_name"), "fact_id"))

    @cached_property
    def fact_investment(self) -> DataFrame:
        f = self.numbered
        dates = self.dim_date.select("date", "date_id")
        f = lookup(f, dates.withColumnRenamed("date_id", "registered_date_id"),
                   "registered_on", "date", "registered_date_id", broadcast=self._broadcastable("dim_date"))
        f = lookup(f, dates.withColumnRenamed("date_id", "approved_date_id"),
                   "approved_on", "date", "approved_date_id", broadcast=self._broadcastable("dim_date"))
        f = lookup(f, self.dim_location, "geo_code", "geo_code", "location_id",
                   broadcast=self._broadcastable("dim_location"))
        for column, table in _TEXT_DIMS.items():
            f = lookup(f, getattr(self, table), column, column, f"{column}_id",
                       broadcast=self._broadcastable(table))
        f = f.withColumn("gov_level_id", list_id("gov_level", GOV_LEVELS))
        f = f.withColumn("intervention_type_id", list_id("intervention_type", INTERVENTION_TYPES))
        f = f.withColumn("cost_variance", cost_variance("updated_cost", "approved_amount"))
        # Many projects mean a shuffle of all facts, which by now have ids in the place of texts.
        f = lookup(f.drop("gov_level", "intervention_type", *_TEXT_DIMS), self.dim_project,
                   "project_code", "project_code", "project_id", broadcast=self._broadcastable("dim_project"))
        return self._keep(conform(f, "fact_investment"))

    @cached_property
    def audit_log(self) -> DataFrame:
        """One INSERT record per fact; the project code is the fact row's own,
        which is the code of its project."""
        logged_at = F.lit(self.run_time.replace(microsecond=0)).cast("timestamp_ntz")
        return conform(self.numbered.select(
            F.col("fact_id").alias("log_id"), F.lit("INSERT").alias("action"), "fact_id",
            "project_code", logged_at.alias("logged_at"), F.lit(self.user).alias("user_name")),
            "audit_log")

    def tables(self) -> dict[str, DataFrame]:
        """The eleven mart tables in load order."""
        out = self.dimensions()
        out["fact_investment"] = self.fact_investment
        out["audit_log"] = self.audit_log
        return out

    # ------------------------------------------------------------ star view
    @property
    def star_view(self) -> DataFrame:
        """Every fact with its dimension attributes."""
        return self.placed_view.drop("src_file", "src_row")

    @cached_property
    def placed_view(self) -> DataFrame:
        """Every fact with its dimension attributes and its source row.

        The fact and the view come from the same numbered rows, and the text
        dimensions map each row's own cleaned value to an id and back, so the
        view reads those values directly; only the place names need the
        location dimension (a fact shows the names of the first row with its
        geo code).  This saves joining the fact back to eight dimensions.
        """
        places = self.dim_location.select(F.col("geo_code").alias("_geo"), "department",
                                          "province", "district")
        if self._broadcastable("dim_location"):
            places = F.broadcast(places)
        rows = self.numbered.drop("department", "province", "district")
        view = rows.join(places, rows["geo_code"] == places["_geo"], "inner")
        view = view.select(
            "fact_id", "project_code", "sector", "entity", "status", "executing_unit",
            "gov_level", "intervention_type", "department", "province", "district",
            "registered_on", F.year("registered_on").alias("year"),
            F.month("registered_on").alias("month"),
            F.date_format("registered_on", "MMMM").alias("month_name"), "approved_on",
            "approved_amount", "updated_cost", "beneficiaries",
            cost_variance("updated_cost", "approved_amount").alias("cost_variance"), "src_file", "src_row")
        return view


def star_view_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The star view of a stored mart: the fact joined to its dimensions."""
    f = tables["fact_investment"]
    def dim(name, *cols):
        return tables[name].select(*cols)
    v = (f.join(dim("dim_project", "project_id", "project_code"), "project_id")
         .join(dim("dim_sector", "sector_id", "sector"), "sector_id")
         .join(dim("dim_entity", "entity_id", "entity"), "entity_id")
         .join(dim("dim_status", "status_id", "status"), "status_id")
         .join(dim("dim_executing_unit", "executing_unit_id", "executing_unit"),
               "executing_unit_id", "left")
         .join(dim("dim_gov_level", "gov_level_id", "gov_level"), "gov_level_id")
         .join(dim("dim_intervention_type", "intervention_type_id", "intervention_type"),
               "intervention_type_id")
         .join(dim("dim_location", "location_id", "department", "province", "district"),
               "location_id")
         .join(dim("dim_date", F.col("date_id").alias("registered_date_id"),
                   F.col("date").alias("registered_on"), "year", "month", "month_name"),
               "registered_date_id")
         .join(dim("dim_date", F.col("date_id").alias("approved_date_id"),
                   F.col("date").alias("approved_on")), "approved_date_id", "left"))
    return v.select(
        "fact_id", "project_code", "sector", "entity", "status", "executing_unit", "gov_level",
        "intervention_type", "department", "province", "district", "registered_on", "year",
        "month", "month_name", "approved_on", "approved_amount", "updated_cost",
        "beneficiaries", "cost_variance")
