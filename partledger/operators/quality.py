"""Data-quality checks and audits, each returning a DataFrame of offenders.

Parquet tables enforce no keys, so the warehouse rules (unique keys, not-null
order keys, column lengths, references) are checked as queries that return the
rows breaking them. Checks guard a write: a load that finds offenders refuses to
replace its tables. Audits only report.

Every check is an aggregation or a ``left_anti`` join: nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger import schemas
from partledger.functions.cleaning import trimmed_length

# Shape rules of cleaned names: users are ``first.last`` in lower-case letters of any
# script with single inner hyphens or apostrophes; components are lower-case ASCII
# words joined by single underscores.
USER_NAME_FORMAT = r"\A\p{Ll}+(?:['-]\p{Ll}+)*\.\p{Ll}+(?:['-]\p{Ll}+)*\z"
COMPONENT_NAME_FORMAT = r"\A[a-z0-9]+(?:_[a-z0-9]+)*\z"


def _as_text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values occurring more than once; values with a null in any key column are exempt."""
    return check_unique_keys({table_name: (df, [keys])})


def _key_rows(df: DataFrame, table_name: str, key_sets: list[list[str]]) -> DataFrame:
    """One (table_name, key_columns, key_value) row per key set of every row, nulls left out."""
    entries = [
        F.when(_all_not_null(keys), F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("key_value")))
        for keys in key_sets]
    return df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("k")).select("k.*")


def _all_not_null(cols: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_unique_keys(tables: dict[str, tuple[DataFrame, list[list[str]]]]) -> DataFrame:
    """Repeated primary or natural keys across several tables, as one frame.

    Every key of every table is unpivoted into (table, key columns, key text), so
    all the key sets are counted by a single aggregation.
    """
    keys = None
    for name, (df, key_sets) in tables.items():
        rows = _key_rows(df, name, key_sets)
        keys = rows if keys is None else keys.unionByName(rows)
    counted = keys.groupBy("table_name", "key_columns", "key_value").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1)


def check_not_null(feeds: dict[bool, DataFrame]) -> DataFrame:
    """Per feed: rows whose order_uuid is null, and all rows (one row per feed, zero included)."""
    result = None
    for priority, df in feeds.items():
        counted = df.agg(F.count_if(F.col("order_uuid").isNull()).alias("null_uuid_rows"),
                         F.count(F.lit(1)).alias("rows")).select(
            F.lit(priority).alias("comp_priority"), "null_uuid_rows", "rows")
        result = counted if result is None else result.unionByName(counted)
    return result


def check_lengths(events: DataFrame) -> DataFrame:
    """Distinct feed values too long for their warehouse column (trailing spaces ignored)."""
    targets = [
        ("components.component_name", "component_name"),
        ("components.system_name", "system_name"),
        ("users.user_name", "ordered_by"),
        ("orders.supplier_uuid", "order_uuid"),
        ("orders.status", "status"),
    ]
    unpivoted = events.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(c).alias("value"),
                 F.lit(schemas.LENGTH_LIMITS[t]).alias("limit"))
        for t, c in targets])).alias("x")).select("x.*")
    too_long = unpivoted.where(F.col("value").isNotNull()).distinct().where(
        trimmed_length("value") > F.col("limit"))
    return too_long.select("target", "value", trimmed_length("value").cast("int").alias("length"))


def check_foreign_keys(orders: DataFrame, components: DataFrame, parts: DataFrame,
                       users: DataFrame) -> DataFrame:
    """Non-null fact references that point to no dimension row.

    The three references are unpivoted into (column, key) pairs and matched
    against the union of the three dimensions' keys in one anti join.
    """
    refs = orders.select("order_id", F.explode(F.array(
        F.struct(F.lit("component_id").alias("column_name"), F.col("component_id").cast("bigint").alias("key_value")),
        F.struct(F.lit("part_id").alias("column_name"), F.col("part_id").cast("bigint").alias("key_value")),
        F.struct(F.lit("ordered_by").alias("column_name"), F.col("ordered_by").cast("bigint").alias("key_value")),
    )).alias("r")).select("order_id", "r.*").where(F.col("key_value").isNotNull())
    targets = (components.select(F.lit("component_id").alias("column_name"), F.col("component_id").alias("key_value"))
               .unionByName(parts.select(F.lit("part_id").alias("column_name"), F.col("part_id").alias("key_value")))
               .unionByName(users.select(F.lit("ordered_by").alias("column_name"), F.col("user_id").alias("key_value"))))
    return refs.join(targets, ["column_name", "key_value"], "left_anti").select("order_id", "column_name", "key_value")


def audit_order_dates(orders: DataFrame) -> DataFrame:
    """Orders with no order date (PENDING ones included)."""
    return orders.where(F.col("order_date").isNull()).select("supplier_uuid", "status")


def audit_reference(orders: DataFrame, dim: DataFrame, fk: str, pk: str) -> DataFrame:
    """Orders whose reference is null or matches no dimension row, one row per order."""
    return (orders.join(dim.select(F.col(pk).alias(fk)), fk, "left_anti")
            .select("supplier_uuid", fk))


def audit_warehouse(orders: DataFrame, components: DataFrame, parts: DataFrame, users: DataFrame) -> DataFrame:
    """The four order audits of a load as one (audit, supplier_uuid) list.

    The three reference audits share one anti join: each order's references are
    unpivoted into (audit, key) pairs, and a null key never matches, so it stays.
    """
    dates = audit_order_dates(orders).select(F.lit("order_date").alias("audit"), "supplier_uuid")
    refs = orders.select("supplier_uuid", F.explode(F.array(
        F.struct(F.lit("part").alias("audit"), F.col("part_id").cast("bigint").alias("key")),
        F.struct(F.lit("component").alias("audit"), F.col("component_id").cast("bigint").alias("key")),
        F.struct(F.lit("user").alias("audit"), F.col("ordered_by").cast("bigint").alias("key")),
    )).alias("r")).select("supplier_uuid", "r.*")
    targets = (parts.select(F.lit("part").alias("audit"), F.col("part_id").alias("key"))
               .unionByName(components.select(F.lit("component").alias("audit"), F.col("component_id").alias("key")))
               .unionByName(users.select(F.lit("user").alias("audit"), F.col("user_id").alias("key"))))
    unresolved = refs.join(targets, ["audit", "key"], "left_anti").select("audit", "supplier_uuid")
    return dates.unionByName(unresolved)


def audit_domains(events: DataFrame) -> DataFrame:
    """Status and system values outside their four-value lists, with row counts per feed."""
    unpivoted = events.select("comp_priority", F.explode(F.array(
        F.struct(F.lit("status").alias("column_name"), F.col("status").alias("value"),
                 F.col("status").isin(*schemas.STATUSES).alias("ok")),
        F.struct(F.lit("system_name").alias("column_name"), F.col("system_name").alias("value"),
                 F.col("system_name").isin(*schemas.SYSTEMS).alias("ok")),
    )).alias("x")).select("comp_priority", "x.*")
    bad = unpivoted.where(F.col("value").isNotNull() & ~F.col("ok"))
    return bad.groupBy("comp_priority", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def audit_formats(users: DataFrame, components: DataFrame) -> DataFrame:
    """Cleaned user and component names whose shape breaks the required formats."""
    bad_users = users.where(F.col("user_name").isNotNull() & ~F.col("user_name").rlike(USER_NAME_FORMAT)).select(
        F.lit("users").alias("table_name"), F.col("user_name").alias("name"))
    bad_components = components.where(
        F.col("component_name").isNotNull() & ~F.col("component_name").rlike(COMPONENT_NAME_FORMAT)).select(
        F.lit("components").alias("table_name"), F.col("component_name").alias("name"))
    return bad_users.unionByName(bad_components).distinct()


def audit_coverage(events: DataFrame, components: DataFrame, parts: DataFrame, users: DataFrame,
                   orders: DataFrame) -> DataFrame:
    """Source members of the feeds that did not reach their warehouse table."""
    comp = (events.where(F.col("component_name").isNotNull()).select("component_name").distinct()
            .join(components.select("component_name"), "component_name", "left_anti")
            .select(F.lit("component").alias("kind"), F.col("component_name").alias("source_key")))
    usr = (events.where(F.col("ordered_by").isNotNull()).select(F.col("ordered_by").alias("user_name")).distinct()
           .join(users.select("user_name"), "user_name", "left_anti")
           .select(F.lit("user").alias("kind"), F.col("user_name").alias("source_key")))
    src_parts = events.where(F.col("manufacturer_id").isNotNull()).select("manufacturer_id", "part_no").distinct()
    dim_parts = parts.select(F.col("manufacturer_id").cast("bigint").alias("m"), F.col("part_no").cast("bigint").alias("p"))
    prt = (src_parts.join(dim_parts, (src_parts["manufacturer_id"] == dim_parts["m"])
                          & src_parts["part_no"].eqNullSafe(dim_parts["p"]), "left_anti")
           .select(F.lit("part").alias("kind"),
                   F.concat_ws(",", _as_text("manufacturer_id"), _as_text("part_no")).alias("source_key")))
    ords = (events.where(F.col("order_uuid").isNotNull()).select("order_uuid").distinct()
            .join(orders.select(F.col("supplier_uuid").alias("order_uuid")), "order_uuid", "left_anti")
            .select(F.lit("order").alias("kind"), F.col("order_uuid").alias("source_key")))
    return comp.unionByName(usr).unionByName(prt).unionByName(ords)


def fact_violations(orders: DataFrame, components: DataFrame, parts: DataFrame, users: DataFrame) -> DataFrame:
    """All rule breaks of an order fact (unique and non-null UUID, lengths, references).

    Returns (rule, detail) rows; an empty result means the fact may be written.
    """
    dup = duplicate_keys(orders, "orders", ["supplier_uuid"]).select(
        F.lit("unique supplier_uuid").alias("rule"), F.col("key_value").alias("detail"))
    null_uuid = orders.where(F.col("supplier_uuid").isNull()).select(
        F.lit("not null supplier_uuid").alias("rule"), F.col("order_id").cast("string").alias("detail"))
    lengths = orders.where((trimmed_length("supplier_uuid") > schemas.LENGTH_LIMITS["orders.supplier_uuid"])
                           | (trimmed_length("status") > schemas.LENGTH_LIMITS["orders.status"])).select(
        F.lit("length").alias("rule"), F.col("supplier_uuid").alias("detail"))
    refs = check_foreign_keys(orders, components, parts, users).select(
        F.lit("reference").alias("rule"),
        F.concat_ws(":", F.col("column_name"), F.col("key_value").cast("string")).alias("detail"))
    return dup.unionByName(null_uuid).unionByName(lengths).unionByName(refs)


def dimension_violations(components: DataFrame, parts: DataFrame, users: DataFrame,
                         new_components: DataFrame, new_users: DataFrame) -> DataFrame:
    """Rule breaks of the three dimensions: unique keys, and lengths of the members being added.

    Rows carried over from an earlier load are not re-judged on length: they are
    already stored and keep their keys.
    """
    dup = check_unique_keys({
        "components": (components, [["component_id"], ["component_name"]]),
        "parts": (parts, [["part_id"], ["manufacturer_id", "part_no"]]),
        "users": (users, [["user_id"], ["user_name"]]),
    }).select(F.concat_ws(" ", F.lit("unique"), "table_name", "key_columns").alias("rule"),
              F.col("key_value").alias("detail"))
    long_comp = new_components.where(trimmed_length("component_name") > 64).select(
        F.lit("length components.component_name").alias("rule"), F.col("component_name").alias("detail"))
    long_user = new_users.where(trimmed_length("user_name") > 32).select(
        F.lit("length users.user_name").alias("rule"), F.col("user_name").alias("detail"))
    return dup.unionByName(long_comp).unionByName(long_user)
