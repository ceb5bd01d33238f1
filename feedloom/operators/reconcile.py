"""Keyed snapshot reconciliation: update, insert and optional delete.

A stored table is keyed by external ids that match feed ids after folding
(case and trailing spaces ignored, see :mod:`feedloom.functions.keys`). A
delivery's valid records update the matched rows (which keep their own key
spelling and their feed-independent columns), insert unmatched records, and
- when the delivery is a full snapshot - remove stored rows it does not
list.

Three shapes are offered:

* :func:`label_rows` - one delivery against the stored table as a single
  full outer join labelling every row ``insert``/``update``/``unchanged``/
  ``delete``/``retained``;
* :func:`apply_alone_metrics` - every delivery applied alone to the stored
  table, counted in one join and one aggregation;
* :func:`replay` - a whole sequence of deliveries applied in order, computed
  in closed form instead of one table rewrite per delivery (see its
  docstring), together with the per-delivery counts a sequential run would
  report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedloom.functions.keys import fold

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
DELETE = "delete"
RETAINED = "retained"


@dataclass(frozen=True)
class KeyedTable:
    """How a stored table is reconciled with feed records."""

    keys: tuple[str, ...]
    values: tuple[str, ...]
    # Columns the feed never sets: kept on update, null on insert.
    kept: tuple[str, ...] = ()
    columns: tuple[str, ...] = field(default=())

    def fold_keys(self, prefix: str = "k") -> list[Column]:
        return [fold(k).alias(f"{prefix}{i}") for i, k in enumerate(self.keys)]

    @property
    def key_names(self) -> list[str]:
        return [f"k{i}" for i in range(len(self.keys))]


PRICES = KeyedTable(
    keys=("product_id_1c", "stock_id_1c"),
    values=("edit_date", "price", "it_rrc", "change_price_date", "load_price_date", "arch"),
    kept=("change_rrc_date",),
    columns=(
        "product_id_1c",
        "stock_id_1c",
        "edit_date",
        "price",
        "it_rrc",
        "change_price_date",
        "load_price_date",
        "arch",
        "change_rrc_date",
    ),
)

FLAGS = KeyedTable(keys=("id_1c",), values=("it_ya",), columns=("id_1c", "it_ya"))


def _keyed(df: DataFrame, spec: KeyedTable, cols: list[str]) -> DataFrame:
    return df.select(*spec.fold_keys(), F.struct(*cols).alias("row"))


# ------------------------------------------------------------------ labels


def label_rows(stored: DataFrame, staged: DataFrame, spec: KeyedTable, delete: bool) -> DataFrame:
    """Every stored row and every unmatched staged record, labelled.

    ``staged`` holds the valid records of one applicable delivery (unique
    folded keys). Output columns: the table's columns (stored spelling for
    matched rows, next values for updates) plus ``label``.
    """
    s = _keyed(stored, spec, list(spec.columns)).alias("s")
    n = _keyed(staged, spec, list(spec.keys) + list(spec.values)).alias("n")
    cond = [F.col(f"s.{k}") == F.col(f"n.{k}") for k in spec.key_names]
    j = s.join(n, cond, "full_outer")
    has_s = F.col("s.row").isNotNull()
    has_n = F.col("n.row").isNotNull()
    changed = F.lit(False)
    for v in spec.values:
        changed = changed | ~F.col(f"s.row.{v}").eqNullSafe(F.col(f"n.row.{v}"))
    label = (
        F.when(has_s & has_n, F.when(changed, F.lit(UPDATE)).otherwise(F.lit(UNCHANGED)))
        .when(has_n, F.lit(INSERT))
        .otherwise(F.lit(DELETE if delete else RETAINED))
    )
    out = []
    for c in spec.columns:
        if c in spec.keys:
            out.append(F.coalesce(F.col(f"s.row.{c}"), F.col(f"n.row.{c}")).alias(c))
        elif c in spec.values:
            out.append(F.when(has_n, F.col(f"n.row.{c}")).otherwise(F.col(f"s.row.{c}")).alias(c))
        else:
            out.append(F.when(has_s, F.col(f"s.row.{c}")).alias(c))
    return j.select(*out, label.alias("label"), *[F.col(f"s.row.{v}").alias(f"old_{v}") for v in spec.values])


def next_table(labelled: DataFrame, spec: KeyedTable) -> DataFrame:
    return labelled.filter(F.col("label") != F.lit(DELETE)).select(*spec.columns)


# --------------------------------------------------- each delivery alone


def apply_alone_metrics(
    stored: DataFrame, records: DataFrame, applicable: DataFrame, spec: KeyedTable
) -> DataFrame:
    """Inserts, updates and deletes of each delivery applied alone.

    ``records``: valid records with ``delivery_id``; ``applicable``: one row
    per delivery to count, with ``delivery_id`` and ``flag``. Deletions are
    ``stored rows - matched rows`` for full snapshots, so no stored row is
    paired with deliveries that do not list it.
    """
    s = stored.select(*spec.fold_keys(), F.struct(*spec.values).alias("old"))
    r = records.join(applicable.select("delivery_id"), "delivery_id", "left_semi").select(
        "delivery_id", *spec.fold_keys(), F.struct(*spec.values).alias("new")
    )
    j = r.join(s, spec.key_names, "left")
    changed = F.lit(False)
    for v in spec.values:
        changed = changed | ~F.col(f"old.{v}").eqNullSafe(F.col(f"new.{v}"))
    per = j.groupBy("delivery_id").agg(
        F.count_if(F.col("old").isNull()).alias("db_inserted"),
        F.count_if(F.col("old").isNotNull() & changed).alias("db_updated"),
        F.count_if(F.col("old").isNotNull()).alias("matched"),
    )
    stored_rows = F.lit(stored.count())
    a = applicable.select("delivery_id", "flag").join(per, "delivery_id", "left")
    return a.select(
        "delivery_id",
        F.coalesce("db_inserted", F.lit(0)).alias("db_inserted"),
        F.coalesce("db_updated", F.lit(0)).alias("db_updated"),
        F.when(F.col("flag"), stored_rows - F.coalesce("matched", F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("db_deleted"),
    )


# ------------------------------------------------------------------ replay


def replay(
    stored: DataFrame, records: DataFrame, applied: DataFrame, spec: KeyedTable
) -> tuple[DataFrame, DataFrame]:
    """Apply a sequence of deliveries in order; return (final table, counts).

    ``applied`` has one row per delivery that changes the table (readable,
    no repeated key, no schema violation, at least one valid record) with
    ``delivery_id``, its position ``seq`` (any increasing integer) and
    ``flag`` (full snapshot). ``records`` are their valid records.

    Closed form. Let ``cf(x)`` count full snapshots with ``seq <= x``. A
    key present in delivery ``i`` whose previous presence was ``p`` existed
    just before ``i`` exactly when no full snapshot lies strictly between
    them (``cf(i-1) == cf(p)``), because such a snapshot cannot list the key.
    Without a previous presence it existed when it is stored and no full
    snapshot preceded ``i``. Presences that did not exist before are inserts
    ("births": they set the spelling and clear the feed-independent
    columns); the others are matches. A key survives the sequence when no
    full snapshot follows its last presence. So the whole replay is one
    shuffle of the records by key, a small lookup of ``cf`` and one join
    with the stored table, instead of one table rewrite per delivery.

    Counts per delivery are those of a sequential run: inserts, updates
    (matched rows whose values change) and deletions, the latter from the
    table size recurrence ``size_i = matched_i + inserted_i`` for a full
    snapshot and ``size_(i-1) + inserted_i`` otherwise.
    """
    seqs = applied.select("delivery_id", F.col("seq").cast("long").alias("seq"), "flag")
    w_all = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cf = seqs.select(
        "seq", "flag", F.sum(F.col("flag").cast("long")).over(w_all).alias("cf")
    )
    # cf strictly before a seq: cf(seq) minus its own flag.
    cf_before = cf.select(
        F.col("seq").alias("b_seq"), (F.col("cf") - F.col("flag").cast("long")).alias("cf_before")
    )
    cf_at = cf.select(F.col("seq").alias("p_seq"), F.col("cf").alias("cf_prev"))
    # Number of full snapshots: a scalar over one row per delivery.
    n_full = F.lit(seqs.agg(F.coalesce(F.sum(F.col("flag").cast("long")), F.lit(0))).first()[0])

    pres = records.join(seqs, "delivery_id").select(
        "seq",
        *spec.fold_keys(),
        F.struct(*spec.keys).alias("spelled"),
        F.struct(*spec.values).alias("vals"),
    )
    by_key = Window.partitionBy(*spec.key_names).orderBy("seq")
    pres = pres.select(
        "*",
        F.lag("seq").over(by_key).alias("prev_seq"),
        F.lag("vals").over(by_key).alias("prev_vals"),
    )
    pres = (
        pres.join(cf_before, pres.seq == cf_before.b_seq)
        .join(cf_at, pres.prev_seq == cf_at.p_seq, "left")
        .drop("b_seq", "p_seq")
    )
    s = stored.select(*spec.fold_keys(), F.struct(*spec.columns).alias("st"))
    pres = pres.join(s, spec.key_names, "left")
    existed = F.when(
        F.col("prev_seq").isNotNull(), F.col("cf_before") == F.col("cf_prev")
    ).otherwise(F.col("st").isNotNull() & (F.col("cf_before") == F.lit(0)))
    before_vals = F.when(F.col("prev_seq").isNotNull(), F.col("prev_vals")).otherwise(
        F.struct(*[F.col(f"st.{v}").alias(v) for v in spec.values])
    )
    changed = F.lit(False)
    for v in spec.values:
        changed = changed | ~F.col(f"vals.{v}").eqNullSafe(before_vals.getField(v))
    pres = pres.select("*", existed.alias("existed"), (existed & changed).alias("updated"))

    # Final state per key present in the sequence.
    per_key = pres.groupBy(*spec.key_names).agg(
        F.max_by("vals", "seq").alias("vals"),
        F.max("seq").alias("last_seq"),
        F.max_by(F.struct("spelled", "seq"), F.when(~F.col("existed"), F.col("seq"))).alias("birth"),
        F.first("st", ignorenulls=True).alias("st"),
    )
    cf_last = cf.select(F.col("seq").alias("l_seq"), F.col("cf").alias("cf_last"))
    per_key = per_key.join(cf_last, per_key.last_seq == cf_last.l_seq)
    survives = F.col("cf_last") == n_full
    born = F.col("birth").isNotNull()
    present_cols = []
    for c in spec.columns:
        if c in spec.keys:
            present_cols.append(
                F.when(born, F.col(f"birth.spelled.{c}")).otherwise(F.col(f"st.{c}")).alias(c)
            )
        elif c in spec.values:
            present_cols.append(F.col(f"vals.{c}").alias(c))
        else:
            present_cols.append(F.when(~born, F.col(f"st.{c}")).alias(c))
    touched = per_key.filter(survives).select(*present_cols)

    # Stored rows no delivery lists survive only when there was no full snapshot.
    listed = pres.select(*spec.key_names).distinct()
    untouched = (
        s.join(listed, spec.key_names, "left_anti")
        .filter(n_full == 0)
        .select(*[F.col(f"st.{c}").alias(c) for c in spec.columns])
    )
    final = touched.unionByName(untouched)

    counts = pres.groupBy("seq").agg(
        F.count_if(~F.col("existed")).alias("inserted"),
        F.count_if("updated").alias("updated"),
        F.count_if("existed").alias("matched"),
    )
    metrics = _size_recurrence(seqs, counts, stored)
    return final, metrics


def _size_recurrence(seqs: DataFrame, counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Deletions per delivery from table sizes, over one row per delivery."""
    d = (
        seqs.join(counts, "seq", "left")
        .na.fill(0, ["inserted", "updated", "matched"])
        .withColumn("stored_rows", F.lit(stored.count()))
    )
    order = Window.orderBy("seq")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Group deliveries into runs that start at a full snapshot.
    d = d.select("*", F.sum(F.col("flag").cast("long")).over(upto).alias("run"))
    run_w = Window.partitionBy("run").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Size after each delivery: a full snapshot resets it to matched + inserted.
    base = F.when(F.col("run") == 0, F.col("stored_rows")).otherwise(F.lit(0))
    anchor = F.when(F.col("flag"), F.col("matched") + F.col("inserted")).otherwise(F.col("inserted"))
    d = d.select("*", (base + F.sum(anchor).over(run_w)).alias("size_after"))
    d = d.select(
        "*", F.coalesce(F.lag("size_after").over(order), F.col("stored_rows")).alias("size_before")
    )
    return d.select(
        "delivery_id",
        "seq",
        F.col("inserted").cast("long").alias("db_inserted"),
        F.col("updated").cast("long").alias("db_updated"),
        F.when(F.col("flag"), F.col("size_before") - F.col("matched"))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("db_deleted"),
        F.col("size_after").cast("long").alias("rows_after"),
    )
