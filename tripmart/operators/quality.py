"""Data-quality checks.  Each check returns its violations as a DataFrame: empty means pass.

``run_checks`` evaluates many checks of one table together: all row-level predicates in a
single aggregation pass, plus one grouped pass per uniqueness check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators.filters import _as_datetime
from tripmart.schemas import columns


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` held by more than one row, with their count ``n``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``values``, with their count ``n``."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field_name``.

    The parent keys are made distinct first, and broadcast when their count is small.
    """
    keys = parent.select(F.col(field_name).alias("_parent_key")).distinct()
    present = child.where(F.col(col).isNotNull())
    return present.join(keys, present[col] == keys["_parent_key"], "left_anti")


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """Combinations of ``cols`` held by more than one row (NULL equal to NULL), with ``n``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_non_negative(df: DataFrame, col: str, strict: bool = False) -> DataFrame:
    """Rows with ``col < 0``; with ``strict``, also ``col = 0``.  NULL passes."""
    return df.where(F.col(col) <= 0) if strict else df.where(F.col(col) < 0)


def check_date_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows whose ``col`` lies outside ``[start, end)``.  NULL passes."""
    lo = F.lit(_as_datetime(start)).cast("timestamp_ntz")
    hi = F.lit(_as_datetime(end)).cast("timestamp_ntz")
    return df.where((F.col(col) < lo) | (F.col(col) >= hi))


def check_time_order(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Rows whose ``end_col`` is strictly earlier than ``start_col``; equal times pass."""
    return df.where(F.col(end_col) < F.col(start_col))


def check_contract(spark: SparkSession, df: DataFrame, contract: StructType | str) -> DataFrame:
    """Columns of ``df`` against a declared contract, matched by exact name, order ignored.

    One row per problem: 'missing' (declared, absent), 'extra' (present, undeclared) or
    'type' (both, types differ).  The comparison reads only the schemas, never the data.
    """
    return spark.createDataFrame(
        contract_problems(df, contract), "column_name string, problem string, expected_type string, actual_type string"
    )


# Spellings of SQL types and the name Spark reports for each.
_TYPE_SYNONYMS = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint",
                  "real": "float", "dec": "decimal", "numeric": "decimal", "bool": "boolean"}


def _normal_type(text: str) -> str:
    t = text.replace(" ", "").lower()
    base, _, rest = t.partition("(")
    base = _TYPE_SYNONYMS.get(base, base)
    if base == "decimal" and not rest:
        return "decimal(10,0)"
    return base + ("(" + rest if rest else "")


def contract_problems(df: DataFrame, contract: StructType | str) -> list[tuple]:
    """The rows of ``check_contract`` as plain tuples, computed from the schemas alone."""
    if isinstance(contract, str):
        expected = {name: _normal_type(t) for name, t in columns(contract)}
    else:
        expected = {f.name: f.dataType.simpleString() for f in contract.fields}
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name, t in expected.items():
        if name not in actual:
            rows.append((name, "missing", t, None))
        elif actual[name] != t:
            rows.append((name, "type", t, actual[name]))
    for name, t in actual.items():
        if name not in expected:
            rows.append((name, "extra", None, t))
    return rows


class ContractViolation(Exception):
    """Raised when a table's columns do not match its declared contract."""


def enforce_contract(spark: SparkSession, df: DataFrame, contract: StructType | str) -> DataFrame:
    """Return ``df`` reordered to the contract, or raise when any column is off contract."""
    problems = contract_problems(df, contract)
    if problems:
        raise ContractViolation(", ".join(f"{name}: {problem}" for name, problem, _, _ in problems))
    names = [n for n, _ in columns(contract)] if isinstance(contract, str) else [f.name for f in contract.fields]
    return df.select(*names)


def check_primary_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key violations: one 'null' row per row with a NULL key part, and one 'duplicate' row
    per complete key combination held by more than one row."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    nulls = df.where(any_null).select(*cols).withColumn("problem", F.lit("null"))
    dups = (
        check_unique_combination(df.where(~any_null), cols)
        .select(*cols)
        .withColumn("problem", F.lit("duplicate"))
    )
    return nulls.unionByName(dups)


@dataclass
class RowCheck:
    """A check failing every row where ``violation`` is true."""

    name: str
    violation: Column


@dataclass
class UniqueCheck:
    """A check failing once per distinct non-NULL value of ``col`` held by several rows."""

    name: str
    col: str


@dataclass
class RelationshipCheck:
    """A check failing every row whose non-NULL ``col`` matches no ``parent_col`` of ``parent``."""

    name: str
    col: str
    parent: DataFrame = field(repr=False)
    parent_col: str = "id"


def _with_violations(df: DataFrame, checks: list) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """``df`` with what its row and relationship checks need, and each check's name and violation.

    Relationship parents are small lookups joined as flags."""
    frame = df
    counts = []
    for i, chk in enumerate(checks):
        if isinstance(chk, RelationshipCheck):
            flag = f"_has_parent_{i}"
            keys = chk.parent.select(F.col(chk.parent_col).alias(f"_pk_{i}")).distinct().withColumn(flag, F.lit(True))
            frame = frame.join(keys, frame[chk.col] == keys[f"_pk_{i}"], "left")
            counts.append((chk.name, F.col(chk.col).isNotNull() & F.col(flag).isNull()))
        elif isinstance(chk, RowCheck):
            counts.append((chk.name, chk.violation))
    return frame, counts


def observed_checks(df: DataFrame, checks: list) -> tuple[DataFrame, Observation]:
    """``df`` unchanged, which counts the failures of its row and relationship checks as it is written.

    The observation holds them by check name once the write is done; no second scan is needed.  Tasks that write
    count once, however often a lost executor makes tasks run again, so best nothing is shuffled in between.
    """
    frame, counts = _with_violations(df, checks)
    observation = Observation()
    failures = [F.count(F.when(violation, True)).alias(name) for name, violation in counts]
    return frame.observe(observation, *failures).select(*df.columns), observation


def key_failures(df: DataFrame, cols: list[str]) -> int:
    """How many complete combinations of ``cols`` more than one row holds."""
    complete = df.select(*cols).dropna()
    return complete.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1").count()


def run_checks(df: DataFrame, checks: list) -> DataFrame:
    """Evaluate ``checks`` on ``df`` into rows ``check, failures, passed``.

    Row and relationship checks are counted together in one pass; relationship parents are
    small lookups joined as flags.  Each uniqueness check is one grouped pass.
    """
    frame, counts = _with_violations(df, checks)
    parts = []
    if counts:
        agg = frame.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(f"c{i}") for i, (_, v) in enumerate(counts)])
        stack = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(counts))
        parts.append(agg.selectExpr(f"stack({len(counts)}, {stack}) as (check, failures)"))
    for chk in checks:
        if isinstance(chk, UniqueCheck):
            parts.append(
                check_unique(df, chk.col).agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(chk.name).alias("check"), "failures")
            )
    if not parts:
        raise ValueError("run_checks needs at least one check")
    out = reduce(DataFrame.unionByName, parts)
    return out.select("check", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


def reconcile(stored: DataFrame, recomputed: DataFrame, keys: list[str], measures: list[str],
              tolerance: float = 1e-9) -> DataFrame:
    """Compare two keyed tables measure by measure.

    One row per key of either side (NULL key parts equal), with ``stored_<m>`` and
    ``recomputed_<m>`` for each measure and ``status``: 'match', 'missing' (only
    recomputed), 'extra' (only stored) or 'differs'.  Floating-point measures match within
    a relative ``tolerance``, since sums in another order can differ in the last bits.
    """
    left = stored.select(*keys, *[F.col(m).alias(f"stored_{m}") for m in measures]).withColumn("_s", F.lit(True))
    right = recomputed.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                              *[F.col(m).alias(f"recomputed_{m}") for m in measures]).withColumn("_r", F.lit(True))
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys])
    joined = left.join(right, cond, "full_outer")
    out_keys = [F.when(F.col("_s").isNotNull(), F.col(k)).otherwise(F.col(f"_r_{k}")).alias(k) for k in keys]
    same = F.lit(True)
    for m in measures:
        a, b = F.col(f"stored_{m}"), F.col(f"recomputed_{m}")
        close = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
        same = same & (a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))
    status = (
        F.when(F.col("_s").isNull(), "missing")
        .when(F.col("_r").isNull(), "extra")
        .when(same, "match")
        .otherwise("differs")
    )
    return joined.select(*out_keys, *[c for m in measures for c in (f"stored_{m}", f"recomputed_{m}")],
                         status.alias("status"))
