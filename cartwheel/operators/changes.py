"""Change-log operators: merge a batch, replay a log, states as of a time, diffs.

A change log is an append-only table of payload columns plus

* ``_action``       'INSERT' or 'DELETE'
* ``_is_update``    true on both halves of an update (DELETE old, INSERT new)
* ``_version``      the batch that wrote the change
* ``_committed_at`` when that batch was committed
* ``_row_id``       identity of a row over time (both update halves share it)

Merge semantics (per batch, matching on the business key against the target
as it stood before the batch):

==================  =========  ===========  ==================================
key in target?      _action    _is_update   effect
==================  =========  ===========  ==================================
yes                 DELETE     false        delete every matching row
yes                 DELETE     true         nothing (old half of an update)
yes                 INSERT     true         overwrite all non-key columns
yes                 INSERT     false        nothing (not an upsert)
no                  INSERT     either       insert (duplicates all go in)
no                  DELETE     either       nothing
==================  =========  ===========  ==================================

A batch in which two change rows would modify one stored row (two updates, or
an update and a delete of the same key) fails, unless ``clashes_fail`` is false:
some tables rightly hold a key more than once, as an order may list a product
twice, and then both rows can change in one batch. There a delete wins over
updates, and of several updates the one with the greatest values applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.text import timestamp_ntz_literal

ACTION = "_action"
IS_UPDATE = "_is_update"
VERSION = "_version"
COMMITTED_AT = "_committed_at"
ROW_ID = "_row_id"
CHANGE_COLUMNS = [ACTION, IS_UPDATE, VERSION, COMMITTED_AT, ROW_ID]

CONFLICT_MESSAGE = "two change rows modify one stored row in a single batch"


def _is_insert() -> Column:
    return F.col(ACTION) == F.lit("INSERT")


def _is_plain_delete() -> Column:
    return (F.col(ACTION) == F.lit("DELETE")) & ~F.col(IS_UPDATE)


def _is_update_insert() -> Column:
    return _is_insert() & F.col(IS_UPDATE)


def _per_key_effects(changes: DataFrame, keys: list[str], values: list[str], by: list[str]) -> DataFrame:
    """One row per ``by`` group: insert count, plain-delete flag, update count
    and the (single) update payload. Partial aggregation runs map-side, so a
    hot key costs one row per task before the shuffle."""
    return changes.groupBy(*by).agg(
        F.sum(_is_insert().cast("long")).alias("_ins"),
        F.max(_is_plain_delete().cast("int")).alias("_del"),
        F.sum(_is_update_insert().cast("long")).alias("_upd"),
        F.max(F.when(_is_update_insert(), F.struct(*[F.col(v) for v in values]))).alias("_new"),
    )


def _unless_clash(conflict: Column, condition: Column) -> Column:
    return F.when(conflict, F.raise_error(F.lit(CONFLICT_MESSAGE))).otherwise(condition)


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: list[str], values: list[str], clashes_fail: bool = True
) -> DataFrame:
    """Apply one batch of (already cleaned) change rows to ``target``.

    ``target`` has exactly ``keys + values``. Target rows are left-joined to
    the per-key effect of the batch (delete, overwrite or keep); the batch
    keys the target holds fall out of the same join, so the batch's INSERT
    rows for the other keys are found by joining two batch-sized inputs. The
    effects are one row per batch key, so adaptive execution can broadcast
    them and the target is read without a shuffle.
    """
    effects = _per_key_effects(changes, keys, values, keys)
    matched = target.join(effects, keys, "left")
    deleted = F.coalesce(F.col("_del"), F.lit(0)) == 1
    updates = F.coalesce(F.col("_upd"), F.lit(0))
    conflict = (updates >= 2) | ((updates >= 1) & deleted)
    kept = matched.where(_unless_clash(conflict, ~deleted) if clashes_fail else ~deleted)
    current = kept.select(
        *keys,
        *[F.when(updates >= 1, F.col("_new")[v]).otherwise(F.col(v)).alias(v) for v in values],
    )
    held = matched.where(F.col("_ins").isNotNull()).select(*keys).distinct()
    added = changes.where(_is_insert()).join(held, keys, "left_anti").select(*keys, *values)
    return current.unionByName(added)


def replay_changes(
    log: DataFrame,
    keys: list[str],
    values: list[str],
    upto_version: int | None = None,
    clashes_fail: bool = True,
) -> DataFrame:
    """The table that batch-wise ``apply_changes`` of every version, in order and
    starting empty, would leave -- computed in one pass over the log.

    Keys evolve independently, and a key is either absent (E) or present (N).
    A version moves E to N when it has any INSERT and N to E when it has a
    plain DELETE, so its effect is "set N", "set E", "toggle" or nothing, and
    the state after each version follows from the last "set" before it and the
    parity of toggles since. The stored rows of a present key are the INSERTs
    of the version that last made it present, overwritten by the payload of
    the last update after that.

    The per-(key, version) summary is numeric only, so it aggregates map-side
    in hash tables (a hot key costs one row per task before the shuffle); the
    windows then see at most one row per key and version. Payloads are only
    touched by the final joins: INSERT rows of each key's birth version, and
    the update row of its last overwrite.
    """
    if upto_version is not None:
        log = log.where(F.col(VERSION) <= F.lit(upto_version))
    summary = log.groupBy(*keys, VERSION).agg(
        F.sum(_is_insert().cast("long")).alias("_ins"),
        F.max(_is_plain_delete().cast("int")).alias("_del"),
        F.sum(_is_update_insert().cast("long")).alias("_upd"),
    )
    has_ins = F.col("_ins") > 0
    has_del = F.col("_del") == 1
    toggle = (has_ins & has_del).cast("long")
    set_to = F.when(has_ins & ~has_del, F.lit(1)).when(~has_ins & has_del, F.lit(0))

    ordered = Window.partitionBy(*keys).orderBy(VERSION)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (
        summary.withColumn("_toggles", F.sum(toggle).over(running))
        .withColumn("_set", F.last(set_to, ignorenulls=True).over(running))
        .withColumn("_set_at", F.last(F.when(set_to.isNotNull(), F.col("_toggles")), ignorenulls=True).over(running))
        .withColumn(
            "_after",
            (F.coalesce(F.col("_set"), F.lit(0)) + F.col("_toggles") - F.coalesce(F.col("_set_at"), F.lit(0))) % 2,
        )
        .withColumn("_before", F.lag("_after", 1, 0).over(ordered))
    )
    present = F.col("_before") == 1
    conflict = present & ((F.col("_upd") >= 2) | ((F.col("_upd") >= 1) & has_del))
    birth = ~present & has_ins
    overwrite = present & (F.col("_upd") >= 1) & ~has_del

    per_key = (
        states.groupBy(*keys)
        .agg(
            F.max_by("_after", VERSION).alias("_final"),
            F.max(F.when(birth, F.col(VERSION))).alias("_born"),
            F.max(F.when(overwrite, F.col(VERSION))).alias("_upd_v"),
            F.max(conflict.cast("int")).alias("_conflict"),
        )
        .where(_unless_clash(F.col("_conflict") == 1, F.col("_final") == 1) if clashes_fail else F.col("_final") == 1)
        .select(
            *keys,
            F.col("_born").alias(VERSION),
            F.when(F.col("_upd_v") > F.col("_born"), F.col("_upd_v")).alias("_upd_v"),
        )
    )
    inserts = log.where(_is_insert())
    born = inserts.select(*keys, VERSION, *values).join(per_key, [*keys, VERSION])
    updates = inserts.where(F.col(IS_UPDATE)).select(
        *keys, F.col(VERSION).alias("_upd_v"), F.struct(*[F.col(v) for v in values]).alias("_new")
    )
    if not clashes_fail:
        updates = updates.groupBy(*keys, "_upd_v").agg(F.max("_new").alias("_new"))
    rows = born.join(updates, [*keys, "_upd_v"], "left")
    return rows.select(
        *keys,
        *[F.when(F.col("_new").isNotNull(), F.col("_new")[v]).otherwise(F.col(v)).alias(v) for v in values],
    )


def state_as_of(log: DataFrame, at, payload: list[str], id_col: str = ROW_ID) -> DataFrame:
    """Rows as they stood at time ``at``: per identity, the last change committed
    at or before ``at`` (by version, DELETE before INSERT) if it is an INSERT."""
    last = (
        log.where(F.col(COMMITTED_AT) <= timestamp_ntz_literal(at))
        .groupBy(id_col)
        .agg(F.max(F.struct(F.col(VERSION), _is_insert().alias("_ins"), *[F.col(c) for c in payload])).alias("_last"))
    )
    return last.where(F.col("_last._ins")).select(*[F.col(f"_last.{c}").alias(c) for c in payload], id_col)


def _emit(old_present: Column, new_present: Column, old: Column, new: Column, payload: list[str]) -> Column:
    """Array of 0-2 change structs for one identity, given old and new rows."""

    def change(row: Column, action: str, upd: bool) -> Column:
        return F.struct(*[row[c].alias(c) for c in payload], F.lit(action).alias(ACTION), F.lit(upd).alias(IS_UPDATE))

    same = F.lit(True)
    for c in payload:
        same = same & old[c].eqNullSafe(new[c])
    return (
        F.when(new_present & ~old_present, F.array(change(new, "INSERT", False)))
        .when(old_present & ~new_present, F.array(change(old, "DELETE", False)))
        .when(old_present & new_present & ~same, F.array(change(old, "DELETE", True), change(new, "INSERT", True)))
        .otherwise(F.filter(F.array(change(new, "INSERT", False)), lambda _: F.lit(False)))
    )


def capture_changes(before: DataFrame, after: DataFrame, id_cols: list[str], payload: list[str]) -> DataFrame:
    """Inserts, deletes and update pairs that turn ``before`` into ``after``.

    One full outer join on the identity; NULL equals NULL when comparing.
    """
    b = before.select(*id_cols, F.struct(*payload).alias("_old"), F.lit(True).alias("_has_old"))
    a = after.select(*id_cols, F.struct(*payload).alias("_new"), F.lit(True).alias("_has_new"))
    joined = b.join(a, id_cols, "full")
    old_present = F.coalesce(F.col("_has_old"), F.lit(False))
    new_present = F.coalesce(F.col("_has_new"), F.lit(False))
    changes = joined.select(
        *id_cols,
        F.explode(_emit(old_present, new_present, F.col("_old"), F.col("_new"), payload)).alias("_c"),
    )
    return changes.select(*[F.col(f"_c.{c}").alias(c) for c in payload], *id_cols, F.col(f"_c.{ACTION}"), F.col(f"_c.{IS_UPDATE}"))


def net_changes(
    log: DataFrame,
    payload: list[str],
    after_version: int,
    to_version: int | None = None,
    id_col: str = ROW_ID,
) -> DataFrame:
    """Net effect per identity of the changes after ``after_version``.

    The old row is the first change if it is a DELETE; the new row is the last
    change if it is an INSERT. An insert later deleted cancels; repeated
    updates collapse into one pair.
    """
    window = log.where(F.col(VERSION) > F.lit(after_version))
    if to_version is not None:
        window = window.where(F.col(VERSION) <= F.lit(to_version))
    key = [F.col(VERSION), _is_insert().alias("_ins")]
    row = [F.col(c) for c in payload]
    ends = window.groupBy(id_col).agg(
        F.min(F.struct(*key, *row)).alias("_first"),
        F.max(F.struct(*key, *row)).alias("_last"),
    )
    old_present = ~F.col("_first._ins")
    new_present = F.col("_last._ins")
    changes = ends.select(
        id_col,
        F.explode(_emit(old_present, new_present, F.col("_first"), F.col("_last"), payload)).alias("_c"),
    )
    return changes.select(*[F.col(f"_c.{c}").alias(c) for c in payload], id_col, F.col(f"_c.{ACTION}"), F.col(f"_c.{IS_UPDATE}"))


# Version given to the rows of a stored table when changes are replayed onto
# it: before any real version.
BASE_VERSION = -(2**62)


def replay_onto(
    table: DataFrame, changes: DataFrame, keys: list[str], values: list[str], clashes_fail: bool = True
) -> DataFrame:
    """``table`` after applying every version of ``changes`` in order.

    The stored rows enter the replay as plain INSERTs of a version before all
    others, so a key they hold is present with exactly those rows; the result
    equals ``apply_changes`` version by version, in one pass.
    """
    base = table.select(
        *keys,
        *values,
        F.lit("INSERT").alias(ACTION),
        F.lit(False).alias(IS_UPDATE),
        F.lit(BASE_VERSION).cast("bigint").alias(VERSION),
    )
    log = base.unionByName(changes.select(*keys, *values, ACTION, IS_UPDATE, VERSION))
    return replay_changes(log, keys, values, clashes_fail=clashes_fail)
