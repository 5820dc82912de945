"""Customer tables: current state (upsert), change history (SCD2), cohorts, identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.functions.text import normalized, strip_ws, trim_upper, with_normalized
from topiclake.operators.ordered import previous_value, running_count, time_block
from topiclake.schemas import CUSTOMER_FIELDS
from topiclake.session import checkpoint_root
from topiclake.sources.versioned import merge_positions

CUSTOMER_COLUMNS = ["id_cliente", *CUSTOMER_FIELDS]
VERSION_ORDER = ["timestamp", "partition", "offset"]


def _latest_per_id(rows: DataFrame) -> DataFrame:
    """Per id: the row with the greatest (timestamp, partition, offset) and the row count.

    ``max`` over a struct is combinable, so a heavily updated id is reduced
    map-side before the shuffle.
    """
    latest = F.max(F.struct(*VERSION_ORDER, *CUSTOMER_FIELDS)).alias("_v")
    return rows.groupBy("id_cliente").agg(latest, F.count(F.lit(1)).alias("versions"))


def customer_current(customers: DataFrame) -> DataFrame:
    """Current customer table from typed customer rows (``extract_customers``)."""
    rows = customers.where(F.col("id_cliente").isNotNull())
    agg = _latest_per_id(rows)
    return agg.select(
        "id_cliente",
        *[F.col(f"_v.{c}").alias(c) for c in CUSTOMER_FIELDS],
        F.col("_v.timestamp").alias("updated_at"),
        "versions",
    )


def merge_customers(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge typed customer rows into a current customer table.

    New ids are inserted; an id whose incoming row is newer (by timestamp,
    partition, offset) replaces its stored version; ``versions`` adds the
    incoming rows.  The rows must not have been applied before --
    ``upsert_customers`` guarantees that with its ledger of positions.
    """
    incoming = batch.where(F.col("id_cliente").isNotNull())
    latest = F.max(F.struct(*VERSION_ORDER, *CUSTOMER_FIELDS)).alias("_v")
    inc = incoming.groupBy("id_cliente").agg(latest, F.count(F.lit(1)).alias("versions"))
    stored = table.select(
        "id_cliente",
        F.struct(
            F.col("updated_at").alias("timestamp"),
            F.col("_partition").alias("partition"),
            F.col("_offset").alias("offset"),
            *CUSTOMER_FIELDS,
        ).alias("_v"),
        "versions",
    )
    both = stored.unionByName(inc)
    agg = both.groupBy("id_cliente").agg(F.max("_v").alias("_v"), F.sum("versions").cast("long").alias("versions"))
    return agg.select(
        "id_cliente",
        *[F.col(f"_v.{c}").alias(c) for c in CUSTOMER_FIELDS],
        F.col("_v.timestamp").alias("updated_at"),
        "versions",
        F.col("_v.partition").alias("_partition"),
        F.col("_v.offset").alias("_offset"),
    )


def empty_customer_table(spark) -> DataFrame:
    fields = ", ".join(f"{c} {'timestamp' if c == 'fecha_registro' else 'string'}" for c in CUSTOMER_FIELDS)
    schema = f"id_cliente string, {fields}, updated_at timestamp, versions bigint, _partition int, _offset bigint"
    return spark.createDataFrame([], schema)


def upsert_customers(table_dir: str, rows: DataFrame) -> DataFrame:
    """Merge typed customer rows into the keyed table stored at ``table_dir``.

    Rows whose (partition, offset) were merged before are ignored, so the
    same messages applied again, or split into other batches, leave the
    same table.  Returns the merged table (with the kept version's log
    position in ``_partition`` / ``_offset``).
    """
    spark = rows.sparkSession
    return merge_positions(
        spark,
        table_dir,
        rows,
        empty_customer_table(spark),
        lambda table, fresh, _applied: merge_customers(table, fresh),
        ["partition", "offset"],
    )


def _row_signature(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in CUSTOMER_FIELDS])


def customer_history(customers: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Validity intervals of each customer: one row per distinct successive version.

    A row opens a new version when any of the nine non-id columns differs
    from the previous row of the id (null equals null).  The previous row
    and the version number come from block-wise scans (days of message
    time), so even an id with a huge history is never sorted in one task.
    """
    rows = customers.where(F.col("id_cliente").isNotNull()).withColumn("_sig", _row_signature())
    block = time_block("timestamp", block_seconds)
    prev = previous_value(rows, ["id_cliente"], VERSION_ORDER, "_sig", block, "_prev_sig")
    flagged = prev.withColumn("_new", F.col("_prev_sig").isNull() | ~F.col("_sig").eqNullSafe(F.col("_prev_sig")))
    numbered = running_count(flagged, ["id_cliente"], VERSION_ORDER, "_new", block, "version")
    versions = numbered.groupBy("id_cliente", "version").agg(
        F.min(F.struct(*VERSION_ORDER, *CUSTOMER_FIELDS)).alias("_f")
    )

    w = Window.partitionBy("id_cliente").orderBy("version")
    out = versions.select(
        "id_cliente",
        F.col("version").cast("int").alias("version"),
        *[F.col(f"_f.{c}").alias(c) for c in CUSTOMER_FIELDS],
        F.col("_f.timestamp").alias("valid_from"),
    ).withColumn("valid_to", F.lead("valid_from").over(w))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def merge_history(history: DataFrame, new_rows: DataFrame, applied_rows: DataFrame) -> DataFrame:
    """Merge new customer rows into a history table, re-versioning the touched ids.

    For every id with new rows, its history is rebuilt from all of its rows
    merged before plus the new ones, so the previous current version is
    closed (or, for a late row, split or folded where it belongs); the
    history of every other id is kept as it is.
    """
    touched = new_rows.where(F.col("id_cliente").isNotNull()).select("id_cliente").distinct()
    rows = applied_rows.join(touched, "id_cliente", "left_semi").unionByName(new_rows)
    rebuilt = customer_history(rows)
    kept = history.join(touched, "id_cliente", "left_anti")
    return kept.unionByName(rebuilt)


def empty_history_table(spark) -> DataFrame:
    fields = ", ".join(f"{c} {'timestamp' if c == 'fecha_registro' else 'string'}" for c in CUSTOMER_FIELDS)
    schema = (
        f"id_cliente string, version int, {fields}, valid_from timestamp, valid_to timestamp, is_current boolean"
    )
    return spark.createDataFrame([], schema)


def upsert_history(table_dir: str, rows: DataFrame) -> DataFrame:
    """Merge typed customer rows into the history table at ``table_dir`` (once per position)."""
    spark = rows.sparkSession
    return merge_positions(spark, table_dir, rows, empty_history_table(spark), merge_history, ["partition", "offset"])


def customer_status_counts(current: DataFrame) -> DataFrame:
    """Current customers per (normalized country, normalized status)."""
    pre = current.groupBy("pais", trim_upper(F.col("estado")).alias("estado")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    norm = pre.withColumn("pais", normalized("pais"))
    return norm.groupBy("pais", "estado").agg(F.sum("customers").cast("long").alias("customers"))


def customer_registration_cohorts(clientes: DataFrame) -> DataFrame:
    """Distinct customers registered per (UTC month, normalized country)."""
    month = F.date_format("fecha_registro", "yyyy-MM")
    cells = clientes.select(month.alias("month"), "pais", "id_cliente").distinct()
    norm = with_normalized(cells, "pais", "_p")
    return norm.groupBy("month", F.col("_p").alias("pais")).agg(
        F.countDistinct("id_cliente").alias("customers")
    )


def email_key(correo: Column) -> Column:
    """Email trimmed and lower-cased; any non-null key links, even an empty one."""
    return F.lower(strip_ws(correo))


def phone_key(telefono: Column) -> Column:
    """Digits of the number before any 'x' extension mark, if at least 7 remain."""
    head = F.regexp_replace(telefono, r"[xX].*$", "")
    digits = F.regexp_replace(head, r"[^0-9]", "")
    return F.when(F.length(digits) >= 7, digits)


def customer_identity_groups(clientes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components of customer ids linked by a shared email or phone key.

    The graph is bipartite (ids -- keys).  Each round propagates the
    smallest id label from ids to their keys and back (two combinable
    aggregations, so a key shared by millions of ids is reduced map-side),
    then shortcuts every label to its own label (pointer jumping), which
    makes long chains converge in a logarithmic number of rounds.  Labels
    are checkpointed to the shared folder every round to cut the lineage.
    All joins are merge joins: broadcasts would pass through the driver,
    several in every round.
    On convergence every id carries the smallest id of its component.
    """
    spark = clientes.sparkSession
    checkpoint_root(spark)
    ids = clientes.select("id_cliente").where(F.col("id_cliente").isNotNull()).distinct()
    keys = clientes.select(
        "id_cliente",
        F.explode(
            F.array(
                F.concat(F.lit("e:"), email_key(F.col("correo"))),
                F.concat(F.lit("p:"), phone_key(F.col("telefono"))),
            )
        ).alias("k"),
    ).where(F.col("k").isNotNull() & F.col("id_cliente").isNotNull()).distinct()
    edges = keys.checkpoint(eager=True)
    labels = ids.select("id_cliente", F.col("id_cliente").alias("label")).checkpoint(eager=True)
    converged = False
    for _ in range(max_rounds):
        key_label = edges.join(labels.hint("merge"), "id_cliente").groupBy("k").agg(F.min("label").alias("kl"))
        via_keys = edges.join(key_label.hint("merge"), "k").groupBy("id_cliente").agg(F.min("kl").alias("nl"))
        step = labels.join(via_keys.hint("merge"), "id_cliente", "left").select(
            "id_cliente", F.least("label", F.coalesce("nl", "label")).alias("label"), F.col("label").alias("old")
        )
        parent = step.select(F.col("id_cliente").alias("label"), F.col("label").alias("pl"))
        jumped = step.join(parent.hint("merge"), "label", "left").select(
            "id_cliente", F.least("label", F.coalesce("pl", "label")).alias("label"), "old"
        ).checkpoint(eager=True)
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            converged = True
            break
    if not converged:
        raise RuntimeError(f"identity groups did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes.hint("merge"), "label").select(
        "id_cliente", F.col("label").alias("group_id"), F.col("group_size").cast("long")
    )


def master_records(current: DataFrame, groups: DataFrame) -> DataFrame:
    """One record per group of customers that share contact details, from its latest known values.

    ``current`` is the current customer table and ``groups`` maps each id to its
    group (``customer_identity_groups``).  Every value comes from the latest row
    that has one; the parts of an address come together from the latest row with a
    street, or else from the latest row.  All of it is maxima, which are combined
    before the shuffle, so a very large group is no burden.
    """
    order = ["updated_at", "id_cliente"]
    known = lambda name: F.max(F.when(F.col(name).isNotNull(), F.struct(*order, name))).alias(f"_{name}")
    own = ["nombre", "apellido", "correo", "telefono", "fecha_registro", "estado"]
    place = F.struct(F.col("direccion").isNotNull().alias("has_street"), *order, "direccion", "ciudad", "pais")
    rows = current.join(groups.select("id_cliente", "group_id").hint("merge"), "id_cliente")
    merged = rows.groupBy(F.col("group_id").alias("master_id")).agg(
        F.count("*").alias("customers"), *map(known, own), F.max(place).alias("_place"), F.max("updated_at").alias("updated_at")
    )
    value = {name: F.col(f"_{name}.{name}") for name in own} | {name: F.col(f"_place.{name}") for name in ("direccion", "ciudad", "pais")}
    return merged.select("master_id", "customers", *[value[name].alias(name) for name in CUSTOMER_FIELDS], "updated_at")
