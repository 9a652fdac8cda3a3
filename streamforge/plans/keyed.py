"""Keyed customer tables: scans, lookups, literal inserts, overwrites and change feeds.

The customer table is keyed by ``cid``, the user table by the 64-bit
``user_id``.  Writes go to a keyed table under the job's folder, first loaded
from the exported table; lookups filter at the source so Parquet skips row
groups whose key statistics exclude the wanted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.operators.keyed import KeyedTable, scan_table
from streamforge.plans.common import job_dir
from streamforge.session import table_path

CUSTOMERS = "customer_names"
NAME_UPDATES = "name_updates"
USERS = "users_many"
CUSTOMER_KEY = ["cid"]
USER_KEY = ["user_id"]

# Winner among name updates of one customer: latest write time, then a
# cleared (null) name, then the greatest name by byte order.
def name_update_order() -> list[Column]:
    return [F.col("updated_at"), F.col("full_name").isNull(), F.col("full_name")]


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, CUSTOMERS), CUSTOMER_KEY)


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, USERS), USER_KEY)


def customer_table(spark: SparkSession, tables_dir: str, work: str) -> KeyedTable:
    """A writable keyed customer table in ``work``, loaded from the exported table."""
    base = customers(spark, tables_dir)
    table = KeyedTable(spark, f"{work}/customer_names", CUSTOMER_KEY, base.schema)
    table.upsert(base, write_id="initial-load")
    return table


def with_match_count(matches: DataFrame) -> DataFrame:
    """Every match with ``n``, the number of matches (a scalar subquery)."""
    return matches.withColumn("n", matches.agg(F.count(F.lit(1))).scalar())


def keyed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of the keyed customer table, names exactly as stored."""
    return customers(spark, tables_dir).select("cid", "full_name")


KEYED_SCAN_SQL = "SELECT cid, full_name FROM customer_names"


def literal_customer(spark: SparkSession, cid: str, full_name: str | None) -> DataFrame:
    """A one-row customer built from literals with bound SQL parameters."""
    return spark.sql(
        "SELECT CAST(:cid AS STRING) AS cid, CAST(:full_name AS STRING) AS full_name",
        args={"cid": cid, "full_name": full_name},
    )


DEFAULT_INSERT_CID = "0123456789abcdef0123456789abcdef"
DEFAULT_INSERT_NAME = "Added Customer"


def keyed_insert_literal(
    spark: SparkSession,
    tables_dir: str,
    cid: str = DEFAULT_INSERT_CID,
    full_name: str | None = DEFAULT_INSERT_NAME,
    work_dir: str | None = None,
) -> DataFrame:
    """Insert one literal customer (an existing key is replaced); read the table back."""
    table = customer_table(spark, tables_dir, job_dir(spark, "keyed_insert_literal", work_dir))
    table.upsert(literal_customer(spark, cid, full_name))
    return table.read()


KEYED_INSERT_LITERAL_SQL = f"""
SELECT cid, full_name FROM customer_names WHERE cid <> '{DEFAULT_INSERT_CID}'
UNION ALL SELECT '{DEFAULT_INSERT_CID}', '{DEFAULT_INSERT_NAME}'
"""


def keyed_overwrite(
    spark: SparkSession,
    tables_dir: str,
    rows: DataFrame | None = None,
    confirm_truncate: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Replace the whole customer table with ``rows`` when truncation is confirmed."""
    table = customer_table(spark, tables_dir, job_dir(spark, "keyed_overwrite", work_dir))
    replacement = rows if rows is not None else literal_customer(spark, DEFAULT_INSERT_CID, DEFAULT_INSERT_NAME)
    table.overwrite(replacement, confirm_truncate=confirm_truncate)
    return table.read()


KEYED_OVERWRITE_SQL = f"SELECT '{DEFAULT_INSERT_CID}' AS cid, '{DEFAULT_INSERT_NAME}' AS full_name"


def apply_name_updates(spark: SparkSession, tables_dir: str, work: str) -> KeyedTable:
    """Load the customer table, then apply the name change feed as one write."""
    table = customer_table(spark, tables_dir, work)
    updates = spark.read.parquet(table_path(tables_dir, NAME_UPDATES))
    table.upsert(updates.select("cid", "full_name", "updated_at"), write_id="name-updates", order=name_update_order())
    return table


def keyed_upsert_batch(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the name change feed, last write winning per customer."""
    return apply_name_updates(spark, tables_dir, job_dir(spark, "keyed_upsert_batch", work_dir)).read()


KEYED_UPSERT_BATCH_SQL = """
WITH ranked AS (
  SELECT cid, full_name,
         row_number() OVER (PARTITION BY cid
                            ORDER BY updated_at DESC, (full_name IS NULL) DESC, full_name DESC) AS rn
  FROM name_updates
), latest AS (SELECT cid, full_name FROM ranked WHERE rn = 1)
SELECT c.cid, c.full_name FROM customer_names c WHERE c.cid NOT IN (SELECT cid FROM latest)
UNION ALL
SELECT cid, full_name FROM latest
"""


def _first_key(df: DataFrame, column: str):
    row = df.agg(F.min(column).alias("k")).first()
    return row["k"] if row else None


def lookup_key(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Point lookup of a customer by exact key (defaults to the smallest key)."""
    table = customers(spark, tables_dir)
    wanted = key if key is not None else _first_key(table, "cid")
    return with_match_count(table.where(F.col("cid") == F.lit(wanted)).select("cid", "full_name"))


LOOKUP_KEY_SQL = """
SELECT cid, full_name, count(*) OVER () AS n FROM customer_names
WHERE cid = (SELECT min(cid) FROM customer_names)
"""


def most_common_name(df: DataFrame):
    """The non-null name held by most rows (ties: smallest by byte order)."""
    row = (
        df.where(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(F.count(F.lit(1)).alias("k"))
        .orderBy(F.col("k").desc(), F.col("full_name"))
        .first()
    )
    return row["full_name"] if row else None


def lookup_value(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Every customer whose name equals ``name`` exactly (defaults to the most common name)."""
    table = customers(spark, tables_dir)
    wanted = name if name is not None else most_common_name(table)
    return with_match_count(table.where(F.col("full_name") == F.lit(wanted)).select("cid", "full_name"))


_MOST_COMMON_NAME_SQL = """(SELECT full_name FROM {t} WHERE full_name IS NOT NULL
   GROUP BY full_name ORDER BY count(*) DESC, full_name LIMIT 1)"""

LOOKUP_VALUE_SQL = f"""
SELECT cid, full_name, count(*) OVER () AS n FROM customer_names
WHERE full_name = {_MOST_COMMON_NAME_SQL.format(t='customer_names')}
"""

DEFAULT_TEXT_RANGE = ("00000000000000000000000000000000", "3fffffffffffffffffffffffffffffff")


def lookup_range_text(spark: SparkSession, tables_dir: str, lo: str = DEFAULT_TEXT_RANGE[0], hi: str = DEFAULT_TEXT_RANGE[1]) -> DataFrame:
    """Customers whose key lies in ``[lo, hi]`` by byte order."""
    return customers(spark, tables_dir).where(F.col("cid").between(F.lit(lo), F.lit(hi))).select("cid", "full_name")


LOOKUP_RANGE_TEXT_SQL = f"""
SELECT cid, full_name FROM customer_names WHERE cid BETWEEN '{DEFAULT_TEXT_RANGE[0]}' AND '{DEFAULT_TEXT_RANGE[1]}'
"""


def _smallest_keys(df: DataFrame, column: str, k: int = 3) -> list:
    return [r[column] for r in df.select(column).orderBy(column).limit(k).collect()]


def lookup_in_text(spark: SparkSession, tables_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Customers whose key is in ``keys`` (repeats allowed; each row at most once).

    By default the list is the three smallest keys, one of them repeated, and
    one key that no customer has.
    """
    table = customers(spark, tables_dir)
    if keys is None:
        found = _smallest_keys(table, "cid")
        keys = found + found[:1] + ["not-a-customer-key"]
    return table.where(F.col("cid").isin(list(dict.fromkeys(keys)))).select("cid", "full_name")


LOOKUP_IN_TEXT_SQL = """
SELECT cid, full_name FROM customer_names
WHERE cid IN (SELECT cid FROM customer_names ORDER BY cid LIMIT 3)
"""

DEFAULT_INT_RANGE = (4294967296, 4294968296)


def lookup_range_int(spark: SparkSession, tables_dir: str, lo: int = DEFAULT_INT_RANGE[0], hi: int = DEFAULT_INT_RANGE[1]) -> DataFrame:
    """Users whose 64-bit key lies in ``[lo, hi]``."""
    return users(spark, tables_dir).where(F.col("user_id").between(F.lit(lo).cast("long"), F.lit(hi).cast("long")))


LOOKUP_RANGE_INT_SQL = f"""
SELECT * FROM users_many WHERE user_id BETWEEN {DEFAULT_INT_RANGE[0]} AND {DEFAULT_INT_RANGE[1]}
"""


def lookup_in_int(spark: SparkSession, tables_dir: str, keys: list[int] | None = None) -> DataFrame:
    """Users whose 64-bit key is in ``keys``; by default the three smallest, a repeat and a missing key."""
    table = users(spark, tables_dir)
    if keys is None:
        found = _smallest_keys(table, "user_id")
        keys = found + found[:1] + [1 << 62]
    return table.where(F.col("user_id").isin([int(k) for k in dict.fromkeys(keys)]))


LOOKUP_IN_INT_SQL = """
SELECT * FROM users_many WHERE user_id IN (SELECT user_id FROM users_many ORDER BY user_id LIMIT 3)
"""


def lookup_value_after_upsert(
    spark: SparkSession, tables_dir: str, name: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Customers whose current name (after the change feed) equals ``name``.

    The filter runs after the latest row per key is chosen, so a superseded
    name never matches.  Defaults to the most common current name.
    """
    current = apply_name_updates(spark, tables_dir, job_dir(spark, "lookup_value_after_upsert", work_dir)).read()
    wanted = name if name is not None else most_common_name(current)
    return with_match_count(current.where(F.col("full_name") == F.lit(wanted)).select("cid", "full_name"))


LOOKUP_VALUE_AFTER_UPSERT_SQL = f"""
WITH cur AS ({KEYED_UPSERT_BATCH_SQL})
SELECT cid, full_name, count(*) OVER () AS n FROM cur
WHERE full_name = {_MOST_COMMON_NAME_SQL.format(t='cur')}
"""
