"""The past of the price table: every state it had, and how it would be without
one of its deliveries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.operators.deliveries import PRICE
from feedloom.operators.reconcile import PRICES
from feedloom.operators.versions import corrected, retraction, versions
from feedloom.plans.context import FeedData
from feedloom.session import new_workspace
from feedloom.sources.snapshots import SnapshotStore


def _versions(data: FeedData, store: SnapshotStore) -> DataFrame:
    """Versions of all price rows, written once: what follows reads them often."""
    applied = data.applied(PRICE)
    return store.read(store.write("price_versions", versions(data.t.warehouses, data.staged_prices(applied), applied, PRICES)))


def price_replay_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of the price table over all price deliveries.

    One row per version of a table row: its columns, the delivery that started it
    and that one's arrival (null as first stored), and the same for its end (null
    while it lasts). :func:`price_table_at` gives the table of any moment.
    """
    data = FeedData(spark, base_dir, feeds=(PRICE,))
    store = SnapshotStore(spark, new_workspace(spark, "price_replay_history"))
    arrivals = data.verdicts.select(F.col("apply_order").cast("long").alias("seq"), "delivery_id", "arrival")
    side = lambda names: arrivals.toDF(*names)
    dated = (
        _versions(data, store)
        .join(side(["from_seq", "from_delivery", "valid_from"]), "from_seq", "left")
        .join(side(["to_seq", "to_delivery", "valid_to"]), "to_seq", "left")
        .select(*PRICES.columns, "from_delivery", "valid_from", "to_delivery", "valid_to")
    )
    return store.write_and_commit({"price_history": dated}, "price history")["price_history"]


def price_table_at(history: DataFrame, moment: _dt.datetime | None = None, delivery_id: int | None = None) -> DataFrame:
    """The whole price table at a moment, or just after a delivery that changed it,
    from the result of :func:`price_replay_history`. Without either it is the table
    as first stored. A time without a zone is in UTC."""
    if delivery_id is not None:
        # Deliveries apply by arrival, then id.
        either = history.where(F.col("from_delivery") == delivery_id).select(F.unix_micros("valid_from"))
        ended = history.where(F.col("to_delivery") == delivery_id).select(F.unix_micros("valid_to"))
        found = either.union(ended).first()
        if found is None:
            raise ValueError(f"delivery {delivery_id} changed no price")
        at = F.struct(F.lit(found[0]).cast("long"), F.lit(delivery_id).cast("long"))
        begun = F.struct(F.unix_micros("valid_from"), "from_delivery") <= at
        over = F.struct(F.unix_micros("valid_to"), "to_delivery") <= at
    elif moment is not None:
        utc = moment if moment.tzinfo else moment.replace(tzinfo=_dt.timezone.utc)
        micros = F.lit((utc - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1))
        begun, over = F.unix_micros("valid_from") <= micros, F.unix_micros("valid_to") <= micros
    else:
        begun, over = F.lit(False), F.lit(False)
    stood = (F.col("from_delivery").isNull() | begun) & (F.col("to_delivery").isNull() | ~over)
    return history.where(stood).select(*PRICES.columns)


def price_delivery_retraction(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    """What must change in the price table for one delivery, the earliest by
    default, to look as though it had never arrived. Later deliveries keep their
    effect.

    One row per product and warehouse that differ: delivery_id, action (insert,
    update or delete) and the row as it should be, or the one to delete. The
    corrected table is written and committed as ``warehouses`` along with the
    changes. A delivery that changed nothing gives no rows.
    """
    data = FeedData(spark, base_dir, feeds=(PRICE,))
    store = SnapshotStore(spark, new_workspace(spark, "price_delivery_retraction"))
    delivery_id = data.first_delivery(PRICE) if delivery_id is None else delivery_id
    applied = data.applied(PRICE)
    past = _versions(data, store)
    found = applied.where(F.col("delivery_id") == delivery_id).select("seq").first()
    # No version begins or ends at -1.
    changes = retraction(past, data.staged_prices(applied), applied, PRICES, found["seq"] if found else -1)
    changes = store.read(store.write("all_changes", changes))
    listed = changes.select(F.lit(delivery_id).cast("long").alias("delivery_id"), "action", *PRICES.columns)
    tables = {"price_changes": listed, "warehouses": corrected(past, changes, PRICES)}
    return store.write_and_commit(tables, f"without:{delivery_id}")["price_changes"]
