"""SQL over the tables: register views, run user SQL, export results.

The query texts below are Spark SQL (the engine's dialect) and are the
shapes users run against the exported and source tables. Each job registers
the folder's tables as views first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docplane.operators import documents as D
from docplane.operators import logs as L
from docplane.operators.flatten import export_simple
from docplane.operators.history import ordered_history
from docplane.sources import tables as S
from docplane.sources.storage import read_table, run_dir, table_path

TABLES = ["order_docs", "customer_docs", "product_docs", "raw_docs", "run_log_lines", "source_collections", "export_files"]

# one labelled row count per table
UNION_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, COUNT(*) AS n FROM {t}" for t in TABLES)

LIMIT_SQL = "SELECT _id, customerId, status, placedAt, updatedAt, total, currency FROM order_docs LIMIT 10"

COUNT_SQL = "SELECT COUNT(*) AS n FROM raw_docs"

GROUP_COUNT_SQL = "SELECT status, COUNT(*) AS n FROM order_docs GROUP BY status"

INNER_JOIN_SQL = """
SELECT o._id AS order_id, c._id AS customer_id, c.name, c.tier, o.total, o.placedAt
FROM order_docs o
JOIN customer_docs c ON o.customerId = c._id
"""

OUTER_JOIN_SQL = """
WITH o AS (
  SELECT customerId AS id, COUNT(*) AS n_orders
  FROM order_docs WHERE customerId IS NOT NULL GROUP BY customerId
)
SELECT COALESCE(o.id, c._id) AS id,
       COALESCE(o.n_orders, 0) AS n_orders,
       o.id IS NOT NULL AS in_orders,
       c._id IS NOT NULL AS in_customers
FROM o FULL OUTER JOIN customer_docs c ON o.id = c._id
"""

SEMI_ANTI_SQL = """
SELECT 'semi' AS kind, c._id AS id
FROM customer_docs c LEFT SEMI JOIN (SELECT DISTINCT customerId FROM order_docs) o ON o.customerId = c._id
UNION ALL
SELECT 'anti' AS kind, o._id AS id
FROM (SELECT _id, customerId FROM order_docs WHERE customerId IS NOT NULL) o
LEFT ANTI JOIN customer_docs c ON o.customerId = c._id
"""

RANGE_JOIN_SQL = """
SELECT o._id AS order_id, c._id AS customer_id, o.placedAt, c.createdAt
FROM order_docs o
JOIN customer_docs c ON o.customerId = c._id AND o.placedAt < c.createdAt
"""

SET_OPS_SQL = """
WITH a AS (SELECT DISTINCT collection AS name FROM raw_docs),
     b AS (SELECT DISTINCT collection_name AS name FROM source_collections)
SELECT 'union' AS op, name FROM (SELECT name FROM a UNION SELECT name FROM b)
UNION ALL SELECT 'intersect' AS op, name FROM (SELECT name FROM a INTERSECT SELECT name FROM b)
UNION ALL SELECT 'raw_except_catalog' AS op, name FROM (SELECT name FROM a EXCEPT SELECT name FROM b)
UNION ALL SELECT 'catalog_except_raw' AS op, name FROM (SELECT name FROM b EXCEPT SELECT name FROM a)
"""

SUBQUERIES_SQL = """
WITH per AS (
  SELECT customerId, COUNT(*) AS n
  FROM order_docs WHERE customerId IS NOT NULL GROUP BY customerId
)
SELECT c._id AS customer_id, p.n AS n_orders
FROM customer_docs c JOIN per p ON p.customerId = c._id
WHERE p.n > (SELECT AVG(n) FROM per)
  AND EXISTS (SELECT 1 FROM (SELECT DISTINCT customerId FROM order_docs WHERE total > 500) o WHERE o.customerId = c._id)
"""

PREDICATES_SQL = """
SELECT _id, total,
       CASE WHEN total < 100 THEN 'low' WHEN total < 300 THEN 'mid' ELSE 'high' END AS band,
       CASE WHEN shipping.address.zip RLIKE '^[0-9]+$' THEN TRY_CAST(shipping.address.zip AS INT) END AS zip_num
FROM order_docs
WHERE lower(trim(status)) IN ('shipped', 'delivered')
  AND total BETWEEN 50 AND 500
  AND currency ILIKE 'eur%'
  AND shipping IS NOT NULL
"""

AGGREGATES_SQL = """
SELECT currency,
       COUNT(*) AS n,
       COUNT(DISTINCT customerId) AS n_customers,
       SUM(total) AS sum_total,
       AVG(total) AS avg_total,
       MIN(total) AS min_total,
       MAX(total) AS max_total,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS n_cancelled
FROM order_docs
GROUP BY currency
HAVING COUNT(*) >= 5
"""

GROUPING_SETS_SQL = """
SELECT currency, status_clean,
       CAST(GROUPING_ID(currency, status_clean) AS INT) AS level,
       COUNT(*) AS n,
       SUM(total) AS sum_total
FROM (SELECT currency, lower(trim(status)) AS status_clean, total FROM order_docs)
GROUP BY ROLLUP(currency, status_clean)
"""

TOP_K_SQL = """
SELECT _id, total, pos FROM (
  SELECT _id, total, CAST(ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, _id) AS INT) AS pos
  FROM (SELECT _id, total FROM order_docs ORDER BY total DESC NULLS LAST, _id LIMIT 30)
) WHERE pos > 10
"""

SCALAR_FUNCTIONS_SQL = """
SELECT _id,
       trunc(CAST(placedAt AS DATE), 'MM') AS month,
       datediff(CAST(updatedAt AS DATE), CAST(placedAt AS DATE)) AS days_to_update,
       lower(trim(status)) AS status_clean,
       round(total, 0) AS total_rounded,
       upper(shipping.address.city) AS city_upper
FROM order_docs
"""

# orders are first reduced to one row per customer id, so a customer holding
# a large share of the orders becomes one row before any join or shuffle
TIER_SQL = """
WITH per AS (
  SELECT customerId, COUNT(*) AS n, SUM(total) AS s FROM order_docs GROUP BY customerId
)
SELECT CASE WHEN c._id IS NULL OR c.tier IS NULL THEN 'unknown' ELSE lower(trim(c.tier)) END AS tier_clean,
       SUM(per.n) AS n_orders,
       COUNT(c._id) AS n_customers,
       SUM(per.s) AS sum_total
FROM per LEFT JOIN customer_docs c ON per.customerId = c._id
GROUP BY 1
"""

APPROX_DISTINCT_SQL = """
SELECT currency, COUNT(*) AS n, approx_count_distinct(customerId, 0.01) AS approx_customers
FROM order_docs GROUP BY currency
"""


def register(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Register the folder's tables as views; returns one status row per table file."""
    names = names or TABLES
    return S.register_tables(spark, {f"{n}.parquet": table_path(folder, n) for n in names})


def _run(spark: SparkSession, folder: str, query: str) -> DataFrame:
    register(spark, folder)
    return S.run_sql(spark, query)


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """A view for each of the folder's collections and logs whose data can all be read."""
    return S.register_tables(spark, {f"{n}.parquet": table_path(folder, n) for n in TABLES}, check=True)


def sql_query(spark: SparkSession, folder: str, query: str = "SELECT collection, COUNT(*) AS n FROM raw_docs GROUP BY collection") -> DataFrame:
    return _run(spark, folder, query)


def sql_console(spark: SparkSession, folder: str, query: str = GROUP_COUNT_SQL) -> DataFrame:
    """Register, run the user's SQL, export the result as CSV and Parquet, return the result."""
    result = _run(spark, folder, query)
    out = run_dir(spark, "console")
    S.write_csv(result, f"{out}/result.csv")
    S.write_parquet(result, f"{out}/result.parquet")
    return spark.read.parquet(f"{out}/result.parquet")


def sql_limit(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, LIMIT_SQL)


def sql_count(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, COUNT_SQL)


def sql_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Column names, simple type strings and positions of the orders table (from its schema)."""
    fields = read_table(spark, folder, "order_docs").schema.fields
    rows = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "column_name string, column_type string, position int")


def sql_group_count(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, GROUP_COUNT_SQL)


def sql_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, INNER_JOIN_SQL)


def sql_union_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, UNION_COUNTS_SQL)


def sql_outer_joins(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, OUTER_JOIN_SQL)


def sql_semi_anti(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, SEMI_ANTI_SQL)


def sql_range_join(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, RANGE_JOIN_SQL)


def sql_set_ops(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, SET_OPS_SQL)


def sql_subqueries(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, SUBQUERIES_SQL)


def sql_predicates(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, PREDICATES_SQL)


def sql_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, AGGREGATES_SQL)


def sql_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, GROUPING_SETS_SQL)


def sql_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer order history: sequence, previous order time, running total, orders in 30 days.

    Computed with :func:`docplane.operators.history.ordered_history`, which
    spreads a customer holding many orders over many tasks instead of one
    window partition.
    """
    orders = read_table(spark, folder, "order_docs")
    hist = ordered_history(orders, "customerId", "placedAt", "_id", "total", window_days=30)
    return hist.select(
        "_id",
        "customerId",
        F.col("seq").cast("int").alias("seq"),
        F.col("prev_time").alias("prev_placed"),
        "running_total",
        F.col("in_window").cast("long").alias("orders_30d"),
    )


def sql_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, TOP_K_SQL)


def sql_scalar_functions(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, SCALAR_FUNCTIONS_SQL)


def orders_per_customer_tier(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, TIER_SQL)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, APPROX_DISTINCT_SQL)


def sql_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """For each error line, the latest earlier start line of the same log file."""
    return L.asof_last_start(read_table(spark, folder, "run_log_lines"))


def sql_json_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Review documents unpacked with JSON and array functions."""
    docs = D.documents(read_table(spark, folder, "raw_docs").filter(F.col("collection") == "reviews"))
    v = F.col("v")
    votes = F.try_variant_get(v, "$.votes", "array<variant>")
    return docs.select(
        "line_id",
        F.try_variant_get(v, "$.rating", "int").alias("rating"),
        F.when(votes.isNull(), F.lit(0)).otherwise(F.size(votes)).cast("int").alias("n_votes"),
        F.when(votes.isNull(), F.lit(0))
        .otherwise(F.size(F.filter(votes, lambda x: F.coalesce(F.try_variant_get(x, "$.up", "boolean"), F.lit(False)))))
        .cast("int")
        .alias("up_votes"),
        F.try_variant_get(v, "$.images[0]", "string").alias("first_image"),
    )


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Customers' id, name, email and tier written as CSV; returns the data lines."""
    result = _run(spark, folder, "SELECT _id, name, email, tier FROM customer_docs")
    S.write_csv(result, f"{run_dir(spark, 'export')}/customers.csv")
    return S.csv_records(result)


def export_nested_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Whole orders written as CSV, objects and arrays as Python literals; returns the records."""
    result = export_simple(_run(spark, folder, "SELECT * FROM order_docs"))
    S.write_csv(result, f"{run_dir(spark, 'export')}/orders.csv")
    return S.csv_records(result)


def export_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The inner-join result written as Parquet and read back, types kept."""
    path = f"{run_dir(spark, 'export')}/orders_with_customers.parquet"
    S.write_parquet(sql_inner_join(spark, folder), path)
    return spark.read.parquet(path)
