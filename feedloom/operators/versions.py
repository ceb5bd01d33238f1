"""Every state of a keyed table over a sequence of deliveries.

A table row lives from the delivery that inserts it to the full snapshot that
removes it, and changes its values in between. :func:`versions` gives one row per
unchanged stretch of such a life, for all deliveries at once: one shuffle of the
records and stored rows by key, however many deliveries there are.
:func:`retraction` uses these versions to leave one delivery out of the past.

Moments are the positions (``seq``) of deliveries in the sequence. 0 stands for
the table as first stored, and null for an end that has not come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedloom.operators.reconcile import DELETE, INSERT, UPDATE, KeyedTable


def _next_full(applied: DataFrame) -> DataFrame:
    """Per delivery the first full snapshot behind it. The window runs over one row
    per delivery."""
    later = Window.orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    return applied.select(
        "delivery_id", F.col("seq").cast("long").alias("seq"), F.min(F.when(F.col("flag"), F.col("seq"))).over(later).cast("long").alias("next_full")
    )


def versions(stored: DataFrame, records: DataFrame, applied: DataFrame, spec: KeyedTable) -> DataFrame:
    """Versions of all rows: the folded keys, the table's columns, from_seq and to_seq.

    ``records`` are the valid records of the deliveries in ``applied``, which has
    delivery_id, seq (1 or more, increasing) and flag (full snapshot). A delivery
    starts a version when it inserts a row or changes a value; the row ends at the
    first full snapshot that does not list it. A row keeps the spelling of its key
    and the columns no feed sets from the moment it was stored or inserted.
    """
    origin = (*spec.keys, *spec.kept)
    first_full = applied.agg(F.min(F.when(F.col("flag"), F.col("seq")))).first()[0]
    at_start = stored.select(
        *spec.fold_keys(),
        F.lit(0).cast("long").alias("seq"),
        F.lit(first_full).cast("long").alias("next_full"),
        F.struct(*origin).alias("origin"),
        F.struct(*spec.values).alias("row"),
    )
    no_value = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema if f.name in spec.kept}
    listed = records.join(_next_full(applied), "delivery_id").select(
        *spec.fold_keys(), "seq", "next_full", F.struct(*spec.keys, *(no_value[c] for c in spec.kept)).alias("origin"), F.struct(*spec.values).alias("row")
    )

    life = Window.partitionBy(*spec.key_names).orderBy("seq")
    following = F.lead("seq").over(life)
    events = at_start.unionByName(listed).select(
        "*",
        following.alias("following"),
        F.when(following.isNull() | (F.col("next_full") < following), F.col("next_full")).alias("removed"),
    )
    born = F.lag("seq").over(life).isNull() | F.lag("removed").over(life).isNotNull()
    events = events.select("*", born.alias("born"), (~F.lag("row").over(life).eqNullSafe(F.col("row"))).alias("changed"))
    so_far = life.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = events.select(
        *spec.key_names,
        "seq",
        "row",
        F.coalesce("removed", "following").alias("end"),
        F.last(F.when(F.col("born"), F.col("origin")), ignorenulls=True).over(so_far).alias("origin"),
        F.sum((F.col("born") | F.col("changed")).cast("int")).over(so_far).alias("version"),
    )
    per = numbered.groupBy(*spec.key_names, "version").agg(
        F.min_by(F.struct("origin", "row"), "seq").alias("as_was"),
        F.min("seq").alias("from_seq"),
        F.max_by("end", "seq").alias("to_seq"),
    )
    column = lambda c: F.col(f"as_was.{'origin' if c in origin else 'row'}.{c}").alias(c)
    return per.select(*spec.key_names, *map(column, spec.columns), "from_seq", "to_seq")


def standing(at: Column | int | None = None) -> Column:
    """The versions that make up the table after the delivery ``at``, or now."""
    if at is None:
        return F.col("to_seq").isNull()
    return (F.col("from_seq") <= at) & (F.col("to_seq").isNull() | (F.col("to_seq") > at))


def retraction(past: DataFrame, records: DataFrame, applied: DataFrame, spec: KeyedTable, seq: int) -> DataFrame:
    """What changes in the table if the delivery ``seq`` had never come: action
    (insert, update or delete), the folded keys and the table's columns.

    ``past`` are the versions with that delivery. Only rows with a version that
    begins or ends at it can differ afterwards: any other row was the same before
    and after it, and later deliveries treat it alike. So the later deliveries are
    applied again to those rows alone, from the table as it stood before.
    """
    touched = past.where((F.col("from_seq") == seq) | (F.col("to_seq") == seq)).select(*spec.key_names).distinct()
    only = lambda df: df.join(touched, spec.key_names, "left_semi")
    before = only(past.where(standing(seq - 1))).select(*spec.columns)
    later = applied.where(F.col("seq") > seq)
    again = only(records.join(later.select("delivery_id"), "delivery_id", "left_semi").select("*", *spec.fold_keys()))
    target = versions(before, again.drop(*spec.key_names), later, spec).where(standing())

    row = lambda df, name: df.select(*spec.key_names, F.struct(*spec.columns).alias(name))
    both = row(only(past.where(standing())), "current").join(row(target, "target"), spec.key_names, "full")
    action = F.when(F.col("current").isNull(), INSERT).when(F.col("target").isNull(), DELETE).otherwise(UPDATE)
    return (
        both.where(~F.col("current").eqNullSafe(F.col("target")))
        .select(*spec.key_names, action.alias("action"), F.coalesce("target", "current").alias("row"))
        .select(*spec.key_names, "action", "row.*")
    )


def corrected(past: DataFrame, changes: DataFrame, spec: KeyedTable) -> DataFrame:
    """The current table with the changes of a retraction made."""
    same = past.where(standing()).join(changes.select(*spec.key_names), spec.key_names, "left_anti")
    return same.select(*spec.columns).unionByName(changes.where(F.col("action") != DELETE).select(*spec.columns))
