"""Which rows of the published legacy view a load changes, worked out for the orders it may have changed.

An order's view row can change when its fact row does, or when a member that it refers to is added
or changed. Only these orders are joined to the dimensions, before and after the load; downstream
copies of the view follow by applying the listed changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger import schemas
from partledger.plans.versions import commit, current_tables, write_tables
from partledger.plans.warehouse import Inputs, WarehouseLoad, legacy_view
from partledger.session import new_work_dir
from partledger.sources.staging import materialize

_REFERENCES = {"components": ("component_id", "component_id"), "parts": ("part_id", "part_id"), "users": ("ordered_by", "user_id")}


def _one_per_order(orders: DataFrame) -> DataFrame:
    """Orders with one row each; of repeated ones the row with the smallest order_id."""
    row = F.struct(*[F.col(c).cast(schemas.ORDER_FACTS[c].dataType).alias(c) for c in schemas.ORDER_COLUMNS])
    return orders.groupBy("supplier_uuid").agg(F.min_by(row, "order_id").alias("row"))


def _changed_orders(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``supplier_uuid`` and the ``old`` and ``new`` row of all orders whose view row may differ."""
    old, new = before["orders"], after["orders"]
    both = old.select("supplier_uuid", F.col("row").alias("old")).join(new.select("supplier_uuid", F.col("row").alias("new")), "supplier_uuid", "full_outer")
    differs = ~F.col("old").eqNullSafe(F.col("new"))
    for name, (reference, key) in _REFERENCES.items():
        member = F.struct(*[F.col(c).cast("string").alias(c) for c in after[name].columns])
        was, now = (t[name].select(F.col(key).alias("id"), member.alias(row)) for t, row in ((before, "was"), (after, "now")))
        moved = was.join(now, "id", "full_outer").where(~F.col("was").eqNullSafe(F.col("now"))).select(F.col("id").alias(f"moved_{name}"))
        # An order that does not differ refers to the same member before and after.
        both = both.join(materialize(moved.distinct(), "moved-members"), F.col(f"new.{reference}") == F.col(f"moved_{name}"), "left")
        differs = differs | F.col(f"moved_{name}").isNotNull()
    return both.where(F.col("supplier_uuid").isNotNull() & differs).select("supplier_uuid", "old", "new")


def view_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows of the legacy view that differ between two versions of the warehouse tables.

    ``change`` is 'insert', 'update' or 'delete'; the other columns are those of the view, as they are
    now or, for a delete, were. A null equals a null only.
    """
    before, after = ({**tables, "orders": _one_per_order(tables["orders"])} for tables in (before, after))
    changed = materialize(_changed_orders(before, after), "changed-orders")

    def shown(tables: dict[str, DataFrame], row: str) -> DataFrame:
        orders = changed.where(F.col(row).isNotNull()).select(f"{row}.*")
        view = legacy_view(orders, *[tables[name] for name in _REFERENCES])
        wide = [F.col(c).cast("bigint").alias(c) if t == "int" else F.col(c) for c, t in view.dtypes]
        return view.select("order_uuid", F.struct(*wide[1:]).alias(row))

    both = shown(before, "old").join(shown(after, "new"), "order_uuid", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select("order_uuid", change.alias("change"), F.coalesce("new", "old").alias("row")).select("order_uuid", "change", "row.*")


def update_legacy_view(spark: SparkSession, warehouse_root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Commit a load's ``tables``, on which the published view rests, and return what that changes in the view."""
    before = current_tables(spark, warehouse_root)
    folders, _ = write_tables(warehouse_root, tables)
    changes = materialize(view_changes(before, {name: spark.read.parquet(*paths) for name, paths in folders.items()}), "view-changes")
    commit(spark, warehouse_root, folders)
    return changes


def update_legacy_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes that tonight's merge into the previous fact makes in the view."""
    root = new_work_dir(spark, "warehouse")
    load = WarehouseLoad(Inputs.from_folder(spark, data_dir), materialize=True)
    given = load.inputs
    commit(spark, root, write_tables(root, {"components": given.known_components, "parts": given.known_parts, "users": given.known_users,
                                            "orders": given.order_facts})[0])
    return update_legacy_view(spark, root, {"components": load.components.table, "parts": load.parts.table, "users": load.users.table,
                                            "orders": load.merged_orders()})
