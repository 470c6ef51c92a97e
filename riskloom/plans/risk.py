"""The risk-table job: label a month of sign-ups and learn per-value fraud rates.

``build_risk_table`` writes value statistics partitioned by variable, the
risk table as nested JSON and as a long Parquet table, under one output
folder per input fingerprint and parameter set. The smaller functions expose
each step as a job of (spark, base_dir).
"""

from __future__ import annotations

import argparse
import dataclasses
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import labels as lab
from riskloom.operators import risk as rk
from riskloom.plans.schedule import DEFAULT_SCHEDULE, Schedule
from riskloom.plans.store import completion_info, job_dir, mark_complete
from riskloom.session import scratch_path
from riskloom.sources.tables import SIGNUP_CATEGORICALS, Tables

RISK_INPUTS = ["signups", "customer_evidence", "customer_status", "session_evidence"]

NESTED_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("retained", T.ArrayType(T.StringType())),
    T.StructField("entries", T.MapType(T.StringType(), T.StructType([
        T.StructField("f", T.LongType()), T.StructField("r", T.DoubleType())]))),
    T.StructField("fallback_r", T.DoubleType()),
])


@dataclasses.dataclass(frozen=True)
class RiskParams:
    sample_size: int = 1_000_000
    seed: int = 17
    variables: tuple[str, ...] = tuple(SIGNUP_CATEGORICALS)
    label: str = "tag"
    min_count: int = 5
    top_n_frequency: int = 20
    top_n_rate: int = 20
    coverage: float = 0.8
    coverage_limit: int = 50
    flat_pct: float = 2.0


class RiskTableBuild:
    """Every step of the risk-table job over one data folder, computed lazily.

    The labelled sample feeds five later steps, so it is written once to the
    shared folder and read back, which also cuts its lineage.
    """

    def __init__(self, spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE,
                 params: RiskParams = RiskParams()):
        self.spark, self.base_dir, self.schedule, self.params = spark, base_dir, schedule, params
        self.tables = Tables(spark, base_dir)

    @cached_property
    def eligible(self) -> DataFrame:
        return lab.eligible_signups(self.tables.signups, self.schedule.risk_start, self.schedule.risk_end)

    @cached_property
    def sample(self) -> DataFrame:
        return lab.sample_rows(self.eligible, self.params.sample_size, self.params.seed)

    @cached_property
    def labelled(self) -> DataFrame:
        t = self.tables
        out = lab.label_signups(self.sample, t.customer_evidence, t.customer_status, t.session_evidence,
                                self.schedule.risk_start, self.schedule.risk_end)
        path = scratch_path(self.spark, "labelled_signups")
        out.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def base_rate(self) -> DataFrame:
        return lab.base_rate(self.labelled)

    @cached_property
    def alpha(self) -> float | None:
        return self.base_rate.first()["alpha"]

    @cached_property
    def stats(self) -> DataFrame:
        return rk.value_stats(self.labelled, list(self.params.variables), self.alpha, self.params.label)

    @cached_property
    def screen(self) -> DataFrame:
        return rk.screen_flat_variables(self.stats, self.params.flat_pct)

    @cached_property
    def frequent(self) -> DataFrame:
        return rk.top_frequent_values(self.stats, self.screen, self.params.top_n_frequency)

    @cached_property
    def risky(self) -> DataFrame:
        return rk.top_risky_values(self.stats, self.screen, self.params.top_n_rate, self.params.min_count)

    @cached_property
    def covering(self) -> DataFrame:
        return rk.coverage_values(self.stats, self.screen, self.params.coverage, self.params.coverage_limit)

    @cached_property
    def representative(self) -> DataFrame:
        return rk.representative_values(self.frequent, self.risky, self.covering, self.screen)

    @cached_property
    def table(self) -> DataFrame:
        return rk.risk_table(self.representative, self.stats)


def risk_table_dir(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE,
                   params: RiskParams = RiskParams()) -> str:
    """Where :func:`build_risk_table` writes unless told otherwise."""
    return job_dir(spark, "risk_table", base_dir, RISK_INPUTS,
                   {"schedule": dataclasses.asdict(schedule), "params": dataclasses.asdict(params)})


def read_value_stats(spark: SparkSession, run: str) -> DataFrame:
    stats = spark.read.parquet(f"{run}/value_stats")
    return stats.select(*[F.col(f.name).cast(f.dataType) for f in rk.STATS_SCHEMA])


def current_run(spark: SparkSession, out: str) -> str | None:
    """The folder of the build that holds in ``out``; None before the first is complete."""
    return completion_info(spark, out).get("run")


def build_risk_table(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE,
                     params: RiskParams = RiskParams(), out_dir: str | None = None,
                     replace: bool = False) -> DataFrame:
    """Learn the risk table and write its outputs; returns the long risk table.

    Every build writes a folder of its own below ``out_dir``: ``value_stats`` (Parquet,
    partitioned by variable, keeping '' apart from NULL), ``risk_table_json`` (one
    nested record per variable) and ``risk_table`` (long Parquet). A small file
    names the build that holds, so a rerun leaves earlier results readable. A
    complete build of the same inputs is reused unless ``replace``.
    """
    out = out_dir or risk_table_dir(spark, base_dir, schedule, params)
    run = current_run(spark, out)
    if replace or run is None:
        run = f"{out}/runs/{uuid.uuid4().hex}"
        build = RiskTableBuild(spark, base_dir, schedule, params)
        build.stats.write.partitionBy("variable").parquet(f"{run}/value_stats")
        stats = read_value_stats(spark, run)
        screen = rk.screen_flat_variables(stats, params.flat_pct)
        rep = rk.representative_values(
            rk.top_frequent_values(stats, screen, params.top_n_frequency),
            rk.top_risky_values(stats, screen, params.top_n_rate, params.min_count),
            rk.coverage_values(stats, screen, params.coverage, params.coverage_limit), screen)
        rk.risk_table(rep, stats).write.parquet(f"{run}/risk_table")
        rk.nest_risk_table(spark.read.schema(rk.RISK_SCHEMA).parquet(f"{run}/risk_table")).write.json(f"{run}/risk_table_json")
        mark_complete(spark, out, {"run": run, "alpha": build.alpha, "start": schedule.risk_start, "end": schedule.risk_end})
    return spark.read.schema(rk.RISK_SCHEMA).parquet(f"{run}/risk_table")


def risk_lookup(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE,
                params: RiskParams = RiskParams()) -> rk.RiskLookup:
    return rk.RiskLookup.from_table(build_risk_table(spark, base_dir, schedule, params))


def read_nested_risk_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NESTED_SCHEMA).json(path)


# Jobs of (spark, base_dir) for each step.

def eligible_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-ups of the risk window that passed the challenge and carry a customer id."""
    return RiskTableBuild(spark, base_dir).eligible


def sample_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    """A uniform, repeatable sample of at most one million eligible sign-ups."""
    return RiskTableBuild(spark, base_dir).sample


def label_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sampled sign-ups with four evidence flags and the risky label."""
    return RiskTableBuild(spark, base_dir).labelled


def label_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, sessions and customers of the labelled sample, overall and per label."""
    return lab.label_profile(RiskTableBuild(spark, base_dir).labelled)


def base_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prior fraud rate alpha over distinct sampled sessions."""
    return RiskTableBuild(spark, base_dir).base_rate


def value_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per variable and value statistics of the labelled sample, written partitioned by variable."""
    stats = RiskTableBuild(spark, base_dir).stats
    path = scratch_path(spark, "value_stats")
    stats.write.mode("overwrite").partitionBy("variable").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in rk.STATS_SCHEMA])


def screen_flat_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which variables have a value common enough to keep."""
    return RiskTableBuild(spark, base_dir).screen


def top_frequent_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 commonest values of each kept variable."""
    return RiskTableBuild(spark, base_dir).frequent


def top_risky_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 riskiest values of each kept variable."""
    return RiskTableBuild(spark, base_dir).risky


def coverage_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The values covering 80% of rows of each kept variable, at most 50."""
    return RiskTableBuild(spark, base_dir).covering


def representative_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The values the risk table retains, with the selections that chose them."""
    return RiskTableBuild(spark, base_dir).representative


def risk_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retained values with count and fraud rate, plus the fallback prior per variable."""
    return RiskTableBuild(spark, base_dir).table


def risk_table_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk table exported as nested JSON records and read back."""
    path = scratch_path(spark, "risk_table_json")
    rk.nest_risk_table(RiskTableBuild(spark, base_dir).table).write.mode("overwrite").json(path)
    return read_nested_risk_table(spark, path)


def build_risk_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full risk-table job with its default window and parameters."""
    return build_risk_table(spark, base_dir, replace=True)


# What each step returns, in DuckDB SQL over the raw tables (exact while the
# eligible rows stay under the sample size).
_CATS = [f"cat_feat{i}" for i in range(1, 6)]

ELIGIBLE_SIGNUPS_SQL = """
SELECT * FROM signups
WHERE CAST(date AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
  AND challengetype = 'Pass' AND customerid IS NOT NULL AND customerid <> 'NULL'
"""

LABEL_SIGNUPS_SQL = f"""
WITH s AS ({ELIGIBLE_SIGNUPS_SQL}),
f AS (
  SELECT s.sessionid, s.customerid, {", ".join("s." + c for c in _CATS)},
    CAST(EXISTS (SELECT 1 FROM customer_evidence e WHERE CAST(e.customer_id AS VARCHAR) = s.customerid
                 AND e.date >= DATE '2025-09-01') AS INTEGER) AS tag1,
    CAST(EXISTS (SELECT 1 FROM session_evidence e WHERE e.sessionid = s.sessionid AND e.source = 'manual_review'
                 AND e.date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30') AS INTEGER) AS tag2,
    CAST(EXISTS (SELECT 1 FROM customer_status c WHERE CAST(c.customer_id AS VARCHAR) = s.customerid
                 AND c.status = 'Fraud') AS INTEGER) AS tag3,
    CAST(EXISTS (SELECT 1 FROM session_evidence e WHERE e.sessionid = s.sessionid AND e.source = 'linked_account'
                 AND e.date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30') AS INTEGER) AS tag4
  FROM s)
SELECT DISTINCT *, CAST(greatest(tag1, tag2, tag3, tag4) AS INTEGER) AS tag FROM f
"""

LABEL_PROFILE_SQL = f"""
WITH l AS ({LABEL_SIGNUPS_SQL}), t AS (SELECT * FROM (VALUES (NULL), (0), (1)) v(tag))
SELECT CAST(t.tag AS INTEGER) AS tag,
  (SELECT COUNT(*) FROM l WHERE t.tag IS NULL OR l.tag = t.tag) AS rows,
  (SELECT COUNT(DISTINCT sessionid) FROM l WHERE t.tag IS NULL OR l.tag = t.tag) AS sessions,
  (SELECT COUNT(DISTINCT customerid) FROM l WHERE t.tag IS NULL OR l.tag = t.tag) AS customers
FROM t
"""

BASE_RATE_SQL = f"""
WITH l AS ({LABEL_SIGNUPS_SQL})
SELECT COUNT(DISTINCT sessionid) AS sessions,
       COUNT(DISTINCT sessionid) FILTER (WHERE tag = 1) AS risky_sessions,
       CASE WHEN COUNT(DISTINCT sessionid) = 0 THEN NULL ELSE
         COUNT(DISTINCT sessionid) FILTER (WHERE tag = 1) / COUNT(DISTINCT sessionid) END AS alpha
FROM l
"""

_VALUE_STATS_BODY = f"""
l AS ({LABEL_SIGNUPS_SQL}),
a AS ({BASE_RATE_SQL}),
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS variable, COALESCE({c}, '') AS value, tag FROM l" for c in _CATS)}),
c AS (SELECT variable, value, COUNT(*) AS counts, COUNT(*) FILTER (WHERE tag = 0) AS good_counts,
             COUNT(*) FILTER (WHERE tag = 1) AS bad_counts FROM u GROUP BY ALL),
vs AS (
  SELECT variable, value, FALSE AS is_unseen, counts, good_counts, bad_counts,
         counts / SUM(counts) OVER (PARTITION BY variable) AS frac,
         SUM(counts) OVER (PARTITION BY variable ORDER BY counts DESC, value ASC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / SUM(counts) OVER (PARTITION BY variable) AS cumsum_frac,
         CASE WHEN good_counts + bad_counts > 0 THEN bad_counts / (good_counts + bad_counts) ELSE 0.0 END
           AS fraud_rate
  FROM c
  UNION ALL
  SELECT v.variable, NULL, TRUE, 0, 0, 0, 0.0, 1.0, (SELECT alpha FROM a)
  FROM (VALUES {", ".join(f"('{c}')" for c in _CATS)}) v(variable)),
sc AS (SELECT variable, MAX(frac) AS max_frac, MAX(frac) * 100 >= 2.0 AS kept FROM vs
       WHERE NOT is_unseen GROUP BY variable),
kv AS (SELECT vs.* FROM vs JOIN sc USING (variable) WHERE sc.kept AND NOT vs.is_unseen),
tf AS (SELECT variable, value, CAST(rk AS INTEGER) AS rank FROM (
         SELECT *, row_number() OVER (PARTITION BY variable ORDER BY counts DESC, value) AS rk FROM kv)
       WHERE rk <= 20),
tr AS (SELECT variable, value, CAST(rk AS INTEGER) AS rank FROM (
         SELECT *, row_number() OVER (PARTITION BY variable ORDER BY
                CASE WHEN counts > 5 THEN fraud_rate ELSE 0.0 END DESC, counts DESC, value) AS rk FROM kv)
       WHERE rk <= 20),
cv AS (SELECT variable, value, CAST(rk AS INTEGER) AS rank FROM (
         SELECT *, row_number() OVER w AS rk, COALESCE(lag(cumsum_frac) OVER w, 0.0) AS prev FROM kv
         WINDOW w AS (PARTITION BY variable ORDER BY counts DESC, value))
       WHERE prev < 0.8 AND rk <= 50),
rv AS (
  SELECT variable, value, FALSE AS is_unseen,
         bool_or(src = 'f') AS by_frequency, bool_or(src = 'r') AS by_rate, bool_or(src = 'c') AS by_coverage
  FROM (SELECT variable, value, 'f' AS src FROM tf UNION ALL SELECT variable, value, 'r' FROM tr
        UNION ALL SELECT variable, value, 'c' FROM cv) GROUP BY variable, value
  UNION ALL
  SELECT variable, NULL, TRUE, FALSE, FALSE, FALSE FROM sc WHERE kept),
rt AS (SELECT rv.variable, rv.value, rv.is_unseen, vs.counts AS f, vs.fraud_rate AS r
       FROM rv JOIN vs ON rv.variable = vs.variable AND rv.value IS NOT DISTINCT FROM vs.value
                       AND rv.is_unseen = vs.is_unseen)
"""

VALUE_STATS_SQL = f"WITH {_VALUE_STATS_BODY} SELECT * FROM vs"
SCREEN_FLAT_VARIABLES_SQL = f"WITH {_VALUE_STATS_BODY} SELECT * FROM sc"
TOP_FREQUENT_VALUES_SQL = f"WITH {_VALUE_STATS_BODY} SELECT * FROM tf"
TOP_RISKY_VALUES_SQL = f"WITH {_VALUE_STATS_BODY} SELECT * FROM tr"
COVERAGE_VALUES_SQL = f"WITH {_VALUE_STATS_BODY} SELECT * FROM cv"
REPRESENTATIVE_VALUES_SQL = f"WITH {_VALUE_STATS_BODY} SELECT * FROM rv"
RISK_TABLE_SQL = f"WITH {_VALUE_STATS_BODY} SELECT * FROM rt"
RISK_TABLE_JSON_SQL = f"""WITH {_VALUE_STATS_BODY}
SELECT variable, COALESCE(list_sort(list(value) FILTER (WHERE NOT is_unseen)), []::VARCHAR[]) AS retained,
       COALESCE(map_from_entries(list(struct_pack(k := value, v := struct_pack(f := f, r := r)))
                                 FILTER (WHERE NOT is_unseen)), MAP {{}}) AS entries,
       MAX(r) FILTER (WHERE is_unseen) AS fallback_r
FROM rt GROUP BY variable
"""


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m riskloom.plans.risk DATA_DIR OUT_DIR --start .. --end ..``."""
    from riskloom.session import build_session
    ap = argparse.ArgumentParser(description=main.__doc__)
    ap.add_argument("data_dir")
    ap.add_argument("out_dir")
    ap.add_argument("--start", default=DEFAULT_SCHEDULE.risk_start)
    ap.add_argument("--end", default=DEFAULT_SCHEDULE.risk_end)
    args = ap.parse_args(argv)
    spark = build_session()
    sched = dataclasses.replace(DEFAULT_SCHEDULE, risk_start=args.start, risk_end=args.end)
    build_risk_table(spark, args.data_dir, sched, out_dir=args.out_dir, replace=True)


if __name__ == "__main__":
    main()
