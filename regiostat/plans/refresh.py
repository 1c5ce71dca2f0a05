"""The daily update: loads, merges, mart builds and data-quality checks in order.

Load steps merge the landed tables into keyed stores under ``stores/``; the
other steps write their result under the refresh folder as ``<step>/<run_id>``.
Each step then appends a line to the run's step log.  A run
stops at the first failing step; started again with the same run id it skips
the steps already logged as done and redoes the rest, so a stop at any point
resumes safely.  Checks log how many violations they found; with ``strict``
a check with violations stops the run like a failure.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regiostat.operators import allocation as al
from regiostat.operators import areas as ar
from regiostat.operators import catalog as cat
from regiostat.operators import census as cen
from regiostat.operators import indicators as ind
from regiostat.operators import prices as pr
from regiostat.operators import spatial as sp
from regiostat.operators.merge import KeyedStore, ShardedLoad
from regiostat.plans.indicators import IndicatorCursorLoad
from regiostat.plans.published import TableRecord, census_records, indicator_records, publish_names, row_counts
from regiostat.plans.spatial import ESTABLISHMENT_BLOCKS, GRID_BLOCKS, POPULATION_BLOCKS
from regiostat.schemas import schema_of
from regiostat.session import new_table_path, store_root
from regiostat.sources.landed import read_landed
from regiostat.sources.ndjson import ndjson_roundtrip

LOG_SCHEMA = "run_id STRING, step STRING, kind STRING, status STRING, rows BIGINT, finished_at DOUBLE"


class DailyRefresh:
    """One daily update of every published table from the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, home: str, run_id: str,
                 strict: bool = False, stores: str | None = None):
        self.spark = spark
        self.root = root
        self.home = home.rstrip("/")
        self.run_id = run_id
        self.stores = stores or f"{self.home}/stores"
        self.strict = strict
        self._broken: dict[str, int] = {}

    # -- bookkeeping --------------------------------------------------------

    @property
    def _log_path(self) -> str:
        return f"{self.home}/_steps"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path).filter(
                F.col("run_id") == self.run_id
            )
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _done(self) -> set[str]:
        return {r.step for r in self.log().filter(F.col("status") != "failed")
                .select("step").collect()}

    def _record(self, step: str, kind: str, status: str, rows: int | None) -> None:
        self.spark.createDataFrame(
            [(self.run_id, step, kind, status, rows, time.time())], LOG_SCHEMA
        ).coalesce(1).write.mode("append").parquet(self._log_path)

    def path(self, step: str) -> str:
        return f"{self.home}/{step}/{self.run_id}"

    def store(self, step: str) -> KeyedStore | None:
        """The keyed store a load step merges into (None for other steps).

        Builds read a store's latest committed version directly, so the daily
        run never copies a store.
        """
        s = self.spark
        stores = {
            "indicator_store": lambda: IndicatorCursorLoad(s, f"{self.stores}/indicators").store,
            "price_store": lambda: KeyedStore(s, f"{self.stores}/prices", pr.PRICE_KEY,
                                              schema=schema_of("price_obs")),
            "member_store": lambda: KeyedStore(s, f"{self.stores}/members", cat.MEMBER_KEY,
                                               cat.MEMBER_ORDER,
                                               schema=schema_of("table_members")),
            "census_store": lambda: self._sharded("census_store").store,
            "grid_population_store": lambda: self._sharded("grid_population_store").store,
            "grid_establishment_store": lambda: self._sharded("grid_establishment_store").store,
        }
        return stores[step]() if step in stores else None

    _SHARDS = {
        "census_store": ("census_obs", cen.CENSUS_KEY, ("topic",)),
        "grid_population_store": ("mesh_pop_obs", sp.POPULATION_GRID_KEY, ()),
        "grid_establishment_store": ("mesh_est_obs", sp.ESTABLISHMENT_GRID_KEY, ()),
    }

    def _sharded(self, step: str) -> ShardedLoad:
        table, keys, partition_by = self._SHARDS[step]
        return ShardedLoad(self.spark, f"{self.stores}/{step}", keys,
                           partition_by=partition_by, schema=schema_of(table))

    def table(self, step: str) -> DataFrame:
        st = self.store(step)
        return st.current() if st is not None else self.spark.read.parquet(self.path(step))

    def _publish(self, step: str, df: DataFrame, partition_by=(), rules: dict[str, Column] | None = None) -> int:
        """Write a step's table; its rows, and those that break one of the ``rules``, are counted on the way."""
        seen = Observation()
        broken = [F.count_if(rule).alias(check) for check, rule in (rules or {}).items()]
        writer = df.observe(seen, F.count("*").alias("rows"), *broken).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(step))
        counts = seen.get
        self._broken |= {check: counts[check] for check in rules or {}}
        return counts["rows"]

    def _check(self, name: str, violations: Callable[[], DataFrame]) -> int:
        """What was counted while the table was written; a resumed run looks at the table."""
        return self._broken[name] if name in self._broken else violations().count()

    # -- steps ---------------------------------------------------------------

    def _landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    def steps(self) -> list[tuple[str, str, Callable[[], int]]]:
        s = self.spark

        publish = self._publish

        def indicators() -> int:
            loader = IndicatorCursorLoad(s, f"{self.stores}/indicators")
            # An empty store is filled with every row; cursors hold from then on.
            first = not loader.store.committed_batches()
            return loader.load_new(self._landed("stat_obs"), full_reload=first).count()

        def keyed(step: str, table: str, load: str) -> Callable[[], int]:
            return lambda: self.store(step).merge_new_loads(self._landed(table), load).count()

        def sharded(step: str) -> Callable[[], int]:
            return lambda: self._sharded(step).load(self._landed(self._SHARDS[step][0])).count()

        def codes() -> int:
            landed = ndjson_roundtrip(ar.area_codes(self._landed("area_code_rows")),
                                      new_table_path(s, "area_codes_ndjson"))
            return publish("area_codes", landed)

        t = self.table
        builds = [
            ("table_list", lambda: publish("table_list",
                                         cat.stage_table_list(self._landed("table_list")))),
            ("municipality_change", lambda: publish("municipality_change", ar.code_changes(
                self._landed("change_sheet_rows"), t("area_codes")))),
            ("municipality", lambda: publish("municipality", ar.classify_areas(t("area_codes")))),
            ("item_lookup", lambda: publish("item_lookup", ind.item_lookup(
                t("member_store"), t("table_list")))),
            ("indicator_marts", lambda: publish("indicator_marts", ind.indicator_mart(
                ind.stage_indicators(t("indicator_store")), t("item_lookup")), ("table_name",))),
            ("series_coverage", lambda: publish("series_coverage",
                                              ind.series_coverage(t("indicator_marts")),
                                              rules={"check_coverage_bounds": ind.coverage_out_of_bounds()})),
            ("stats_catalog", lambda: publish("stats_catalog", cat.stats_catalog(
                t("table_list"), t("member_store")))),
            ("item_catalog", lambda: publish("item_catalog", cat.item_catalog(
                t("table_list"), t("member_store")))),
            ("price_index", lambda: publish("price_index", pr.price_index(t("price_store")))),
            ("census_marts", lambda: publish("census_marts", cen.census_marts(
                t("census_store").select(*cen.CURRENT_CENSUS_COLUMNS)), ("topic",),
                {"check_area_levels": F.col("area_level").isNull()})),
            ("small_area", lambda: publish("small_area", sp.boundary_small_areas(
                self._landed("area_polygons")))),
            ("mesh_1km", lambda: publish("mesh_1km", sp.grid_boundary(
                self._landed("mesh_polygons")))),
            ("daytime_population_mesh_1km", self._daytime),
            ("named_tables", self._name_tables),
        ]
        checks = [
            ("check_area_levels", lambda: cen.unknown_area_levels(t("census_marts"))),
            ("check_allocation_totals", lambda: al.allocation_misses(
                t("daytime_population_mesh_1km"), t("indicator_marts"))),
            ("check_catalog_complete", lambda: cat.catalog_gaps(
                t("table_list"), t("item_catalog"), ind.INDICATOR_TABLE_IDS)),
            ("check_grid_blocks", lambda: sp.grid_block_mismatch(t("mesh_1km"), GRID_BLOCKS)),
            ("check_shard_coverage", lambda: sp.source_block_mismatch(
                t("grid_population_store"), t("grid_establishment_store"),
                POPULATION_BLOCKS, ESTABLISHMENT_BLOCKS)),
            ("check_cells_have_boundary", lambda: sp.cell_universe(
                t("grid_population_store"), t("grid_establishment_store")).join(
                t("mesh_1km").select("mesh_code"), "mesh_code", "left_anti")),
            ("check_codes_resolvable", lambda: ar.unresolvable_codes(t("municipality"))),
            ("check_hierarchy", lambda: ar.hierarchy_breaks(t("municipality"))),
            ("check_name_split", lambda: ar.unsplit_district_names(t("municipality"))),
            ("check_no_fanout", lambda: ind.fanout_report(t("indicator_store"),
                                                          t("indicator_marts"))),
            ("check_coverage_bounds", lambda: ind.coverage_bound_violations(
                t("series_coverage"))),
            ("check_taxonomy", lambda: cat.taxonomy_gaps(t("table_list"),
                                                         self._landed("field_seed"))),
            ("check_column_rules", lambda: ar.column_rule_failures(
                t("municipality"), "municipality", unique=["area_code"],
                not_null=["area_code", "area_kind", "is_municipality"],
                accepted={"area_kind": ar.AREA_KINDS}).unionByName(ar.column_rule_failures(
                    t("item_lookup"), "stg_item_lookup", unique=["item_code"],
                    not_null=["item_code"]))),
        ]
        return (
            [("indicator_store", "load", indicators), ("price_store", "load", keyed("price_store", "price_obs", "load_id")),
             ("member_store", "load", keyed("member_store", "table_members", "fetched_at")),
             ("census_store", "load", sharded("census_store")),
             ("grid_population_store", "load", sharded("grid_population_store")),
             ("grid_establishment_store", "load", sharded("grid_establishment_store")),
             ("area_codes", "load", codes)]
            + [(n, "build", f) for n, f in builds]
            + [(n, "check", (lambda n=n, f=f: self._check(n, f))) for n, f in checks]
        )

    def _daytime(self) -> int:
        t = self.table
        pop = t("grid_population_store").select(*sp.POPULATION_GRID_COLUMNS)
        est = t("grid_establishment_store").select(*sp.ESTABLISHMENT_GRID_COLUMNS)
        cells = sp.cell_universe(pop, est)
        assignment = sp.assign_cells(sp.cell_centroids(cells), t("small_area"))
        combined = al.combine_cell_measures(al.cell_totals(pop, est, cells), assignment)
        controls = al.control_totals(t("indicator_marts"))
        return self._publish("daytime_population_mesh_1km",
                             al.daytime_mart(al.allocate(combined, controls)))

    #: Tables published under the names of their steps.
    NAMED = ("daytime_population_mesh_1km", "small_area", "mesh_1km", "municipality", "municipality_change",
             "price_index", "item_catalog", "series_coverage", "stats_catalog")

    def _name_tables(self) -> int:
        """Let any session open this run's tables by name under ``home``; the last run's stay in place until then."""
        own = [TableRecord(name, self.path(name), self.table(name).schema.json()) for name in self.NAMED]
        records = [*own, *indicator_records(self.path("indicator_marts"), self.table("indicator_marts")),
                   *census_records(self.path("census_marts"), self.table("census_marts"))]
        publish_names(self.spark, self.home, records)
        return len(records)

    # -- running -------------------------------------------------------------

    #: Neighbouring builds that don't read one another's tables.
    TOGETHER = (("table_list", "municipality_change", "municipality"),
                ("stats_catalog", "item_catalog", "price_index", "census_marts", "small_area", "mesh_1km"))

    def run(self, kinds: Sequence[str] = ("load", "build", "check")) -> DataFrame:
        """Run the steps of these ``kinds`` not yet done in this run; stop at the first failure.

        Loads fill stores of their own and checks only read published tables,
        so each of the two groups runs as concurrent Spark jobs, and so do
        builds that don't need each other.
        """
        done = self._done()
        groups: dict = {}
        for step in self.steps():
            name, kind, _ = step
            if name not in done and kind in kinds:
                groups.setdefault(next((g for g in self.TOGETHER if name in g), name if kind == "build" else kind), []).append(step)
        for group in groups.values():
            self._run_together(group)
        return self.log()

    def _run_together(self, steps: list[tuple[str, str, Callable[[], int]]]) -> None:
        """Run steps that do not need each other at the same time and log them one by one afterwards."""
        with ThreadPoolExecutor(max_workers=8) as pool:
            futures = [(name, kind, pool.submit(fn)) for name, kind, fn in steps]
        for name, kind, future in futures:
            try:
                rows = future.result()
            except Exception:
                self._record(name, kind, "failed", None)
                raise
            status = "violations" if kind == "check" and rows else "done"
            self._record(name, kind, status, rows)
            if status == "violations" and self.strict:
                raise RuntimeError(f"check {name} found {rows} violations")


def daily_refresh(spark: SparkSession, root: str, run_id: str | None = None, home: str | None = None) -> DataFrame:
    """Run the whole daily update and return its step log.

    With a ``home`` folder the stores of earlier runs are kept up and a stopped
    run is resumed; then ``run_id`` names the run, such as its day, since a run
    skips what a run of its name has done.  Without one everything is built afresh.
    """
    if home and not run_id:
        raise ValueError("a refresh that keeps its folder needs a run_id")
    return DailyRefresh(spark, root, home or new_table_path(spark, "daily_refresh"), run_id or "once").run()


def publish_marts(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Build every table of the dataset afresh and publish it by name under ``place``, replacing the last publication.

    Returns each table's name and number of rows, read back by name.  Any later
    session opens them with ``published.open_table(spark, place, name)``.
    """
    place = place or f"{store_root(spark)}/published"
    DailyRefresh(spark, root, place, uuid.uuid4().hex, stores=new_table_path(spark, "publication")).run(("load", "build"))
    return row_counts(spark, place)
