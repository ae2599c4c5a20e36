"""A caller's single SELECT over one dataset, checked against an allow-list.

Spark's own parser turns the text into an unresolved logical plan; the policy here
only walks that plan on the driver (node and expression class names, function
names, relation names), never the data. Accepted queries run through ``spark.sql``
over a temporary view and get the same Catalyst optimisation as any other query.
The row limit is clamped to 10,000 and a ``truncated`` flag tells whether the limit
cut the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE = "current_dataset"
MAX_ROWS = 10_000

# functions a caller may use, by group
ALLOWED_FUNCTIONS = {
    # aggregate
    "count", "sum", "avg", "min", "max", "stddev", "variance",
    # string
    "lower", "upper", "length", "char_length", "trim", "ltrim", "rtrim", "substring",
    "substr", "concat", "replace",
    # math
    "abs", "round", "floor", "ceil", "ceiling", "sqrt", "power", "pow", "mod", "sign",
    "log", "log10", "exp",
    # date
    "extract", "date_part", "date_trunc", "cast",
    # conditional
    "coalesce", "nullif", "greatest", "least",
}
# Spark's parser turns BETWEEN into a function call of this name
PARSER_FUNCTIONS = {"between"}
ALLOWED_NODES = {"Project", "Filter", "Aggregate", "Sort", "GlobalLimit", "LocalLimit",
                 "UnresolvedRelation", "SubqueryAlias", "Distinct", "Deduplicate",
                 "UnresolvedHaving"}
REJECTED_EXPRESSIONS = {"ScalarSubquery", "Exists", "ListQuery", "LateralSubquery",
                        "UnresolvedTableValuedFunction", "UnresolvedGenerator"}


# names that Spark reads as a function call without parentheses
BARE_FUNCTIONS = {"current_user", "session_user", "user", "current_date", "current_time", "current_timestamp",
                  "localtimestamp", "current_catalog", "current_database", "current_schema", "grouping__id"}


class QueryRejected(ValueError):
    """The statement breaks the query policy; the message names the rule."""


def _seq(scala_seq) -> list:
    it = scala_seq.iterator()
    out = []
    while it.hasNext():
        out.append(it.next())
    return out


def _simple(obj) -> str:
    return obj.getClass().getSimpleName().rstrip("$")


def _walk_expression(expr, found: dict) -> None:
    name = _simple(expr)
    if name in REJECTED_EXPRESSIONS:
        raise QueryRejected(f"subqueries and table functions are not allowed ({name})")
    if name.startswith("Current") or (name == "UnresolvedAttribute" and [p.lower() for p in _seq(expr.nameParts())][-1] in BARE_FUNCTIONS):
        raise QueryRejected("session values are not allowed")
    if name == "UnresolvedFunction":
        parts = [p.lower() for p in _seq(expr.nameParts())]
        fn = parts[-1]
        if fn not in ALLOWED_FUNCTIONS and fn not in PARSER_FUNCTIONS:
            raise QueryRejected(f"function not allowed: {fn}")
        found["functions"].add(fn)
    if name in ("UnresolvedAttribute", "UnresolvedStar"):
        found["columns"] += 1
    for child in _seq(expr.children()):
        _walk_expression(child, found)


def _walk_plan(node, found: dict) -> None:
    name = _simple(node)
    if name not in ALLOWED_NODES:
        raise QueryRejected(f"statement or clause not allowed ({name})")
    if name == "SubqueryAlias" and _simple(node.child()) != "UnresolvedRelation":
        raise QueryRejected("derived tables are not allowed")
    if name == "UnresolvedRelation":
        parts = [p.lower() for p in _seq(node.multipartIdentifier())]
        if parts != [TABLE]:
            raise QueryRejected(f"only {TABLE} may be queried")
        found["relations"] += 1
    for expr in _seq(node.expressions()):
        _walk_expression(expr, found)
    for child in _seq(node.children()):
        _walk_plan(child, found)


def check(spark: SparkSession, sql: str) -> int | None:
    """Validate ``sql``; return its literal LIMIT (None when absent)."""
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except Exception as exc:
        raise QueryRejected(f"not a single valid SELECT: {str(exc).splitlines()[0]}") from None
    found = {"functions": set(), "relations": 0, "columns": 0}
    _walk_plan(plan, found)
    if found["relations"] == 0:
        raise QueryRejected(f"the query must read {TABLE}")
    if found["relations"] > 1:
        raise QueryRejected("self joins are not allowed")
    limit = None
    if _simple(plan) == "GlobalLimit":
        expr = plan.limitExpr()
        if _simple(expr) != "Literal" or expr.dataType().simpleString() not in ("int", "bigint") or expr.value() < 0:
            raise QueryRejected("LIMIT must be a whole number from 0")
        limit = int(expr.value())
    return limit


def query_rows(spark: SparkSession, dataset: DataFrame, sql: str,
               max_rows: int = MAX_ROWS) -> DataFrame:
    """Run a checked SELECT over ``dataset``; add a ``truncated`` flag column."""
    limit = check(spark, sql)
    effective = max_rows if limit is None else min(limit, max_rows)
    dataset.createOrReplaceTempView(TABLE)
    result = spark.sql(sql).limit(effective)
    rows = result.select(F.count(F.lit(1))).scalar()
    truncated = (F.lit(effective) > 0) & (rows == F.lit(effective))
    return result.withColumn("truncated", truncated)
