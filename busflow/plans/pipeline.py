"""The twelve models wired together over the three raw tables.

``Models`` builds every model lazily from the raw DataFrames, so a job asks
for the one it needs and Catalyst prunes the rest.  ``build_models`` stores the
marts and reports, each replaced in full, exposes the staged models as views
and keeps the intermediate models unstored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.plans import history, models, reports, service, staging
from busflow.sources.tables import read_table, write_replacing

# Order in which the models are built and reported.
MODEL_NAMES = [
    "stg_arrivals", "stg_line_status", "stg_stop_points", "int_arrivals_enriched", "int_line_health",
    "fct_arrivals", "dim_lines", "dim_stoppoints", "active_stops", "busiest_stations",
    "time_to_station", "line_delays",
]
STAGED_MODELS = ["stg_arrivals", "stg_line_status", "stg_stop_points"]
INTERMEDIATE_MODELS = ["int_arrivals_enriched", "int_line_health"]
STORED_MODELS = [m for m in MODEL_NAMES if m not in STAGED_MODELS + INTERMEDIATE_MODELS]


# Reference SQL of every model and report: (query, models it reads).  Composed
# into one statement over the raw tables by :func:`model_sql`.
MODEL_SQL: dict[str, tuple[str, tuple[str, ...]]] = {
    "stg_arrivals": (staging.STG_ARRIVALS_SQL, ()),
    "stg_line_status": (staging.STG_LINE_STATUS_SQL, ()),
    "stg_stop_points": (staging.STG_STOP_POINTS_SQL, ()),
    "int_arrivals_enriched": (
        models.INT_ARRIVALS_ENRICHED_SQL, ("stg_arrivals", "stg_stop_points", "stg_line_status")
    ),
    "int_line_health": (models.INT_LINE_HEALTH_SQL, ("stg_arrivals", "stg_line_status")),
    "fct_arrivals": (models.FCT_ARRIVALS_SQL, ("stg_arrivals", "stg_line_status")),
    "dim_lines": (models.DIM_LINES_SQL, ("int_arrivals_enriched",)),
    "dim_stoppoints": (models.DIM_STOPPOINTS_SQL, ("int_arrivals_enriched",)),
    "arrivals_per_stop": (reports.ARRIVALS_PER_STOP_SQL, ("int_arrivals_enriched",)),
    "active_stops": (reports.ACTIVE_STOPS_SQL, ("int_arrivals_enriched",)),
    "arrivals_per_station": (reports.ARRIVALS_PER_STATION_SQL, ("fct_arrivals",)),
    "busiest_stations": (reports.BUSIEST_STATIONS_SQL, ("fct_arrivals",)),
    "average_wait": (reports.AVERAGE_WAIT_SQL, ("fct_arrivals",)),
    "time_to_station": (reports.TIME_TO_STATION_SQL, ("fct_arrivals",)),
    "line_delays": (reports.LINE_DELAYS_SQL, ("int_line_health",)),
    "line_delays_hourly": (reports.LINE_DELAYS_HOURLY_SQL, ("int_line_health",)),
    "average_wait_by_line": (reports.AVERAGE_WAIT_BY_LINE_SQL, ("stg_arrivals", "stg_line_status")),
    "average_delay_per_line": (reports.AVERAGE_DELAY_PER_LINE_SQL, ("stg_line_status",)),
    "station_congestion_index": (reports.STATION_CONGESTION_INDEX_SQL, ("int_arrivals_enriched",)),
    "line_status_history": (history.LINE_STATUS_HISTORY_SQL, ()),
    "arrival_delays": (history.ARRIVAL_DELAYS_SQL, ("line_status_history",)),
    "disruption_impact": (history.DISRUPTION_IMPACT_SQL, ("line_status_history", "arrival_delays")),
    "headway_regularity": (history.HEADWAY_REGULARITY_SQL, ("arrival_delays",)),
    "line_speeds": (service.LINE_SPEEDS_SQL, ("arrival_delays",)),
    "capture_gaps": (service.CAPTURE_GAPS_SQL, ()),
    "prediction_accuracy": (history.PREDICTION_ACCURACY_SQL, ()),
    "stop_dwell_by_hour": (history.STOP_DWELL_BY_HOUR_SQL, ("int_arrivals_enriched",)),
}


def _ordered_deps(names, seen=None) -> list[str]:
    seen = [] if seen is None else seen
    for n in names:
        if n not in seen:
            _ordered_deps(MODEL_SQL[n][1], seen)
            seen.append(n)
    return seen


def model_sql(name: str, body: str | None = None, deps: tuple[str, ...] | None = None) -> str:
    """One SQL statement over the raw tables computing ``name`` (or ``body`` over ``deps``)."""
    body = MODEL_SQL[name][0] if body is None else body
    deps = MODEL_SQL[name][1] if deps is None else deps
    ctes = [f"{d} AS ({MODEL_SQL[d][0].strip()})" for d in _ordered_deps(deps)]
    body = body.strip()
    if body[:5].upper() == "WITH ":
        # The body's own common table expressions join the list after its dependencies.
        return "WITH " + ",\n".join([*ctes, body[5:]])
    return ("WITH " + ",\n".join(ctes) + "\n" if ctes else "") + body


class Models:
    """All models over one set of raw arrivals, line-status and stop tables."""

    def __init__(self, arrivals_raw: DataFrame, line_status_raw: DataFrame, stop_points_raw: DataFrame):
        self.arrivals_raw = arrivals_raw
        self.line_status_raw = line_status_raw
        self.stop_points_raw = stop_points_raw

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> Models:
        return cls(
            read_table(spark, root, "arrivals_raw"),
            read_table(spark, root, "line_status_raw"),
            read_table(spark, root, "stop_points_raw"),
        )

    @cached_property
    def stg_arrivals(self) -> DataFrame:
        return staging.stage_arrivals(self.arrivals_raw)

    @cached_property
    def stg_line_status(self) -> DataFrame:
        return staging.stage_line_status(self.line_status_raw)

    @cached_property
    def stg_stop_points(self) -> DataFrame:
        return staging.stage_stop_points(self.stop_points_raw)

    @cached_property
    def int_arrivals_enriched(self) -> DataFrame:
        return models.arrivals_enriched(self.stg_arrivals, self.stg_stop_points, self.stg_line_status)

    @cached_property
    def int_line_health(self) -> DataFrame:
        return models.line_health(self.stg_arrivals, self.stg_line_status)

    @cached_property
    def fct_arrivals(self) -> DataFrame:
        return models.arrivals_fact(self.stg_arrivals, self.stg_line_status)

    @cached_property
    def dim_lines(self) -> DataFrame:
        return models.lines_dimension(self.int_arrivals_enriched)

    @cached_property
    def dim_stoppoints(self) -> DataFrame:
        return models.stops_dimension(self.int_arrivals_enriched)

    @cached_property
    def active_stops(self) -> DataFrame:
        return reports.active_stops(self.int_arrivals_enriched)

    @cached_property
    def busiest_stations(self) -> DataFrame:
        return reports.busiest_stations(self.fct_arrivals)

    @cached_property
    def time_to_station(self) -> DataFrame:
        return reports.time_to_station(self.fct_arrivals)

    @cached_property
    def line_delays(self) -> DataFrame:
        return reports.line_delays(self.int_line_health)

    def using(self, **frames: DataFrame) -> Models:
        """A copy that takes the given DataFrames as the named models (for
        example a stored fact), rebuilding only what depends on them."""
        out = Models(self.arrivals_raw, self.line_status_raw, self.stop_points_raw)
        order = MODEL_NAMES
        first = min(order.index(n) for n in frames)
        for name in order[:first]:
            if name in self.__dict__:
                out.__dict__[name] = self.__dict__[name]
        out.__dict__.update(frames)
        return out

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register_staged_views(self, spark: SparkSession) -> None:
        """Expose the three staged models as temporary views of the same names."""
        for name in STAGED_MODELS:
            staging.as_view(spark, self.model(name), name)


def with_stored_arrivals(spark: SparkSession, m: Models, folder: str) -> Models:
    """``m`` with its staged arrivals written once to ``folder`` and read back.

    Jobs that read several models (a full build, a test run) would otherwise
    deduplicate the arrivals history once per model; the stored copy is read
    with column pruning by each of them and cuts their lineage, so a lost
    executor does not send them back to the raw history.
    """
    staged = spark.read.parquet(write_replacing(m.stg_arrivals, f"{folder.rstrip('/')}/stg_arrivals"))
    return m.using(stg_arrivals=staged)


def build_models(
    spark: SparkSession, m: Models, warehouse: str, contracts: bool = True, tests=None
) -> DataFrame:
    """Build all twelve models and return ``(model, rows)`` per model.

    The staged models become views; the intermediate models stay unstored.  The
    seven marts and reports are written under ``warehouse``, each replaced in
    full (a new build of the table, see :func:`busflow.sources.tables.write_replacing`),
    after their declared column types are checked (a failing contract stops
    the build before anything of that model is written).  The staged arrivals
    feed six models, so they are written once (:func:`with_stored_arrivals`)
    instead of deduplicating the history six times; the reports over the fact
    read the stored fact back.  With ``tests`` (a list of data tests) their results are
    stored as ``data_test_results`` next to the models.
    """
    from busflow.operators.quality import enforce_contract

    m.register_staged_views(spark)
    built = with_stored_arrivals(spark, m, f"{warehouse.rstrip('/')}/_work")
    stored: dict[str, DataFrame] = {}
    for name in STORED_MODELS:
        df = built.model(name)
        if contracts:
            enforce_contract(name, df)
        stored[name] = spark.read.parquet(write_replacing(df, f"{warehouse.rstrip('/')}/{name}"))
        if name == "fct_arrivals":
            built = built.using(fct_arrivals=stored[name])
    counts = []
    for name in MODEL_NAMES:
        df = stored[name] if name in stored else built.model(name)
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    if tests:
        from busflow.operators.quality import run_tests

        named = {n: (stored[n] if n in stored else built.model(n)) for n in {t.model for t in tests}}
        write_replacing(run_tests(named, tests), f"{warehouse.rstrip('/')}/data_test_results")
    # Twelve small counts, computed now so the result does not re-run the build.
    return spark.createDataFrame(out.collect(), out.schema)


def model_counts_sql(raw_ctes: str = "") -> str:
    """Reference SQL of ``build_models``' output: each model's row count.

    ``raw_ctes`` may define ``arrivals_raw``, ``line_status_raw`` and
    ``stop_points_raw`` (``name AS (...)``, comma separated) in place of the tables.
    """
    names = list(MODEL_NAMES)
    ctes = [f"{d} AS ({MODEL_SQL[d][0].strip()})" for d in _ordered_deps(names)]
    if raw_ctes:
        ctes.insert(0, raw_ctes)
    body = "\nUNION ALL\n".join(f"SELECT '{n}' AS model, count(*) AS rows FROM {n}" for n in names)
    return "WITH " + ",\n".join(ctes) + "\n" + body
