"""Data-quality checks: uniqueness, completeness, allowed values, freshness and
declared column types.

The row-returning checks give the offending rows (an empty result passes).  The
summary form runs several tests over one model and reports one row per test
with its failure count, computed by aggregates rather than by collecting rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Freshness limits of the arrivals and line-status sources, in seconds.
WARN_AFTER_SECONDS = 2 * 24 * 3600
ERROR_AFTER_SECONDS = 5 * 24 * 3600


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns; an empty string passes."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, compared byte for byte, with row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


@dataclass(frozen=True)
class DataTest:
    """One declared test: ``kind`` is 'unique', 'not_null' or 'accepted_values'."""

    model: str
    kind: str
    column: str
    values: tuple[str, ...] = ()


TEST_RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("test", T.StringType()),
    T.StructField("column", T.StringType()), T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _failures(df: DataFrame, test: DataTest) -> DataFrame:
    """One row with the failure count of ``test`` over ``df``."""
    c = F.col(test.column)
    if test.kind == "unique":
        dup = check_unique(df, test.column)
        counted = dup.agg(F.count(F.lit(1)).alias("failures"))
    elif test.kind == "not_null":
        counted = df.agg(F.count(F.when(c.isNull(), True)).alias("failures"))
    elif test.kind == "accepted_values":
        counted = check_accepted_values(df, test.column, test.values).agg(F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown test kind {test.kind!r}")
    return counted.select(
        F.lit(test.model).alias("model"), F.lit(test.kind).alias("test"), F.lit(test.column).alias("column"),
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def run_tests(models: dict[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Run ``tests`` over the named models: one row per test, in declaration order."""
    parts = [_failures(models[t.model], t) for t in tests]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_freshness(
    sources: dict[str, tuple[DataFrame, str]],
    as_of: Column | None = None,
    warn_after: int = WARN_AFTER_SECONDS,
    error_after: int = ERROR_AFTER_SECONDS,
) -> DataFrame:
    """Freshness of each source: its newest non-NULL instant, its age at ``as_of``
    and a status.

    ``sources`` maps a name to (DataFrame, instant column).  Ages are whole
    seconds, rounded down, negative when the newest instant is after ``as_of``;
    the status goes by the exact age.  A source is 'error' when older than ``error_after`` or when it has no
    instant at all, 'warn' when older than ``warn_after``, else 'pass'.
    ``as_of`` defaults to the current time.
    """
    now = F.current_timestamp() if as_of is None else as_of
    parts = []
    for name, (df, column) in sources.items():
        newest = df.agg(F.max(column).alias("loaded_at"))
        micros = F.unix_micros(now) - F.unix_micros(F.col("loaded_at"))
        older = lambda seconds: F.col("age") > F.lit(seconds * 1_000_000)
        parts.append(
            newest.select(F.lit(name).alias("source"), "loaded_at", micros.alias("age")).select(
                "source", "loaded_at", F.floor(F.col("age") / 1_000_000).cast("long").alias("age_seconds"),
                F.when(F.col("age").isNull() | older(error_after), "error")
                .when(older(warn_after), "warn")
                .otherwise("pass")
                .alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared column types of the stored models whose contracts are enforced.
CONTRACTS: dict[str, list[tuple[str, str]]] = {
    "fct_arrivals": [
        ("trip_id", "string"), ("timing_source", "timestamp"), ("expected_arrival", "timestamp"),
        ("time_to_station", "bigint"), ("created_at", "timestamp"),
    ],
    "busiest_stations": [("station_name", "string"), ("num_arrivals", "bigint")],
    "time_to_station": [("trip_id", "string")],
}


# Reference SQL of the contract check on a correct build: every declared column has its type.
CONTRACT_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS \"column\", '{t}' AS expected, '{t}' AS actual, TRUE AS ok"
    for m, cols in CONTRACTS.items() for c, t in cols
)


class ContractError(ValueError):
    """A model's built columns do not have their declared types."""


def contract_rows(model: str, df: DataFrame) -> list[tuple[str, str, str, str | None, bool]]:
    """(model, column, expected, actual, ok) for each declared column of ``model``."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [
        (model, col, expected, actual.get(col), actual.get(col) == expected)
        for col, expected in CONTRACTS.get(model, [])
    ]


def check_contracts(spark: SparkSession, built: dict[str, DataFrame]) -> DataFrame:
    """One row per declared column of the built models; ``ok`` is true when the types agree."""
    rows = []
    for model in CONTRACTS:
        if model in built:
            rows.extend(contract_rows(model, built[model]))
    schema = "model string, column string, expected string, actual string, ok boolean"
    return spark.createDataFrame(rows, schema)


def enforce_contract(model: str, df: DataFrame) -> None:
    """Raise :class:`ContractError` if ``df`` breaks ``model``'s declared column types."""
    bad = [r for r in contract_rows(model, df) if not r[4]]
    if bad:
        raise ContractError(f"{model}: columns do not match their contract: {bad}")
