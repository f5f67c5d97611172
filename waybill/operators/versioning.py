"""Change batches, row provenance and snapshot comparison.

A change batch takes effect whole or not at all: its result is validated
before it is accepted, and a rejected batch leaves no trace in the data.
Each row records the last accepted batch that changed it, so the state as
of any batch can be recomputed from the original table and the change log.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.money import as_money, raise_percent
from waybill.operators.changes import require_unique
from waybill.operators.integrity import RowRule, row_violations
from waybill.session import cut_lineage

RAISE = "raise_percent"
SET = "set_price"


@dataclass
class BatchDecision:
    accepted: list[int]
    rejected: list[tuple[int, str]]


def _apply_change(price: Column, change: Column) -> Column:
    """Price after one change ``struct(batch_id, kind, amount)``."""
    return (F.when(change["kind"] == F.lit(RAISE), raise_percent(price, change["amount"]))
            .when(change["kind"] == F.lit(SET), as_money(change["amount"]))
            .otherwise(price))


def _price_after(price: Column, changes: Column, batches: list[int]) -> Column:
    """Fold the changes of ``batches`` (in batch order) over ``price``."""
    if not batches:
        return price
    wanted = F.array(*[F.lit(b) for b in batches])
    chosen = F.filter(changes, lambda c: F.array_contains(wanted, c["batch_id"]))
    return F.aggregate(chosen, price, lambda acc, c: _apply_change(acc, c))


def _last_batch(changes: Column, batches: list[int]) -> Column:
    if not batches:
        return F.lit(0)
    wanted = F.array(*[F.lit(b) for b in batches])
    chosen = F.filter(changes, lambda c: F.array_contains(wanted, c["batch_id"]))
    return F.coalesce(F.array_max(F.transform(chosen, lambda c: c["batch_id"])), F.lit(0))


def attach_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` with column ``_changes``: the sorted array of its change rows.

    ``changes`` has ``(batch_id, key, kind, amount)``, at most one row per
    batch and key; a row's array is bounded by the number of batches. The
    result is stored in the checkpoint folder, so the per-batch validation
    passes read it instead of recomputing the join.
    """
    require_unique(changes, ["batch_id", key], "change rows")
    per_key = changes.groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct(F.col("batch_id").cast("int").alias("batch_id"), F.col("kind"),
                 F.col("amount").cast("decimal(19,2)").alias("amount")))).alias("_changes"))
    empty = F.array().cast("array<struct<batch_id:int,kind:string,amount:decimal(19,2)>>")
    joined = table.join(per_key, key, "left").withColumn("_changes", F.coalesce("_changes", empty))
    return cut_lineage(joined.select(*table.columns, "_changes"))


def decide_batches(with_changes: DataFrame, price: str, batch_ids: list[int]) -> BatchDecision:
    """Accept or reject each batch in order; a batch producing a negative price is rejected whole.

    Each decision is one scan that stops at the first offending row; the
    price before a batch folds only the batches accepted so far.
    """
    accepted: list[int] = []
    rejected: list[tuple[int, str]] = []
    for b in batch_ids:
        before = _price_after(F.col(price), F.col("_changes"), accepted)
        mine = F.filter(F.col("_changes"), lambda c: c["batch_id"] == F.lit(b))
        after = _price_after(before, mine, [b])
        bad = with_changes.where((F.size(mine) > 0) & (after < 0)).limit(1).count()
        if bad:
            rejected.append((b, "negative price"))
        else:
            accepted.append(b)
    return BatchDecision(accepted, rejected)


def prices_after(with_changes: DataFrame, key: str, price: str, batches: list[int],
                 stamp: str = "last_batch") -> DataFrame:
    """``(key, price, stamp)`` after applying ``batches``; ``stamp`` is the last batch that touched the row."""
    return with_changes.select(
        key, _price_after(F.col(price), F.col("_changes"), sorted(batches)).alias(price),
        _last_batch(F.col("_changes"), batches).cast("int").alias(stamp))


def price_intervals(with_changes: DataFrame, key: str, price: str, batches: list[int]) -> DataFrame:
    """Every price a row has had: ``(key, valid_from, valid_to, price)``, by the ``batches`` that touched it.

    A price holds from batch ``valid_from`` (0 for the stored price) until
    before ``valid_to`` (NULL for the latest one), so any past state of the
    whole table is a filter on its history.
    """
    state = "array<struct<batch_id:int,price:decimal(19,2)>>"
    chosen = F.filter("_changes", lambda c: c["batch_id"].isin(batches)) if batches else F.filter(
        "_changes", lambda c: F.lit(False))
    first = F.array(F.struct(F.lit(0).alias("batch_id"), F.col(price).alias("price"))).cast(state)
    states = F.aggregate(chosen, first, lambda held, c: F.concat(held, F.array(F.struct(
        c["batch_id"].alias("batch_id"), _apply_change(F.element_at(held, -1)["price"], c).alias("price")))).cast(state))
    listed = with_changes.select(key, states.alias("states"))
    return listed.select(key, "states", F.posexplode("states").alias("at", "state")).select(
        key, F.col("state.batch_id").alias("valid_from"),
        F.get("states", F.col("at") + 1)["batch_id"].alias("valid_to"), F.col("state.price").alias(price))


def diff_tables(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """``(key..., change)`` for keys added, removed or changed between two snapshots.

    Rows are matched on ``key`` by a full outer join; a row is changed when
    any other column differs, NULL equal to NULL. Identical rows give nothing.
    """
    others = [c for c in before.columns if c not in key]
    b = before.select(*key, *[F.col(c).alias(f"b_{c}") for c in others], F.lit(True).alias("_b"))
    a = after.select(*key, *[F.col(c).alias(f"a_{c}") for c in others], F.lit(True).alias("_a"))
    j = b.join(a, key, "full")
    differs = reduce(lambda x, y: x | y, [~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")) for c in others],
                     F.lit(False))
    change = (F.when(F.col("_b").isNull(), F.lit("added"))
              .when(F.col("_a").isNull(), F.lit("removed"))
              .when(differs, F.lit("changed")))
    return j.select(*key, change.alias("change")).where(F.col("change").isNotNull())


def differing_ranges(before: DataFrame, after: DataFrame, key: list[str], ranges: int) -> tuple[DataFrame, DataFrame]:
    """The rows of both snapshots whose keys lie in a range of key hashes that isn't the same in both.

    Each snapshot is summed up to a row count and two checksums per range; no
    more than ``ranges`` rows of sums are compared, and only they are broadcast.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(ranges)).alias("_range")

    def sums(rows: DataFrame) -> DataFrame:
        row = F.xxhash64(*before.columns)
        return rows.select(place, row.alias("_row")).groupBy("_range").agg(
            F.count(F.lit(1)).alias("_rows"), F.bit_xor("_row").alias("_xor"), F.sum(F.shiftright("_row", 24)).alias("_sum"))

    both = sums(before).unionByName(sums(after))
    uneven = cut_lineage(both.groupBy("_range", "_rows", "_xor", "_sum").count().where("count = 1").select("_range").distinct())
    pick = lambda rows: rows.select("*", place).join(F.broadcast(uneven), "_range", "left_semi").drop("_range")
    return pick(before), pick(after)


def diff_snapshots(before: DataFrame, after: DataFrame, key: list[str], ranges: int = 1 << 16) -> DataFrame:
    """What :func:`diff_tables` returns, for large snapshots that differ little.

    Only ranges of keys whose checksums differ are joined, so most rows are read
    but not shuffled.
    """
    return diff_tables(*differing_ranges(before, after.select(*before.columns), key, ranges), key)


def resolve_concurrent(target: DataFrame, earlier: DataFrame, later: DataFrame,
                       key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Apply two concurrent change sets; on a key both touch, the earlier set wins.

    ``earlier`` and ``later`` hold the key and the columns each set writes.
    Returns ``(new table, conflicts)``; conflicts are the keys touched by
    both, even in different columns, with the losing set's name.
    """
    require_unique(earlier, key, "the earlier changes")
    require_unique(later, key, "the later changes")
    conflicts = earlier.select(*key).distinct().join(later.select(*key).distinct(), key)
    later_ok = later.join(conflicts, key, "left_anti")
    out = target
    for changes, tag in ((earlier, "_e"), (later_ok, "_l")):
        cols = [c for c in changes.columns if c not in key]
        ch = changes.select(*key, *[F.col(c).alias(f"{tag}{c}") for c in cols], F.lit(True).alias(tag))
        j = out.join(ch, key, "left")
        out = j.select(*[F.when(F.col(tag).isNotNull(), F.col(f"{tag}{c}")).otherwise(F.col(c)).alias(c)
                         if c in cols else F.col(c) for c in target.columns])
    return out, conflicts.withColumn("losing_change_set", F.lit("later"))


@dataclass
class ChangeBatch:
    """One batch of changes: a function from the current table to the new table (same columns)."""

    batch_id: int
    change: Callable[[DataFrame], DataFrame]


def apply_change_batches(table: DataFrame, batches: list[ChangeBatch], key: list[str], rules: list[RowRule],
                         stamp: str = "batch_id") -> tuple[DataFrame, BatchDecision]:
    """Apply batches in order; each takes effect whole or not at all.

    A batch's new table is compared with the current one on ``key``; rows
    it adds or changes are checked with ``rules`` and any violation rejects
    the batch. Accepted batches stamp the rows they added or changed with
    their id in column ``stamp`` (0 for rows no batch touched). Each
    accepted state is stored in the checkpoint folder, so a long chain of
    batches keeps a short plan.
    """
    data_cols = [c for c in table.columns if c != stamp]
    current = table if stamp in table.columns else table.withColumn(stamp, F.lit(0))
    current = cut_lineage(current)
    accepted: list[int] = []
    rejected: list[tuple[int, str]] = []
    for batch in batches:
        before = current.select(*data_cols)
        candidate = batch.change(before).select(*data_cols)
        touched = diff_tables(before, candidate, key).where(F.col("change") != "removed").select(*key)
        checked = candidate.join(touched, key, "left_semi")
        if row_violations(checked, "batch", rules).limit(1).count():
            rejected.append((batch.batch_id, "rule broken"))
            continue
        marks = touched.withColumn("_touched", F.lit(True))
        stamps = current.select(*key, stamp)
        current = cut_lineage(
            candidate.join(stamps, key, "left").join(marks, key, "left")
            .select(*data_cols, F.when(F.col("_touched"), F.lit(batch.batch_id))
                    .otherwise(F.coalesce(F.col(stamp), F.lit(0))).alias(stamp)))
        accepted.append(batch.batch_id)
    return current, BatchDecision(accepted, rejected)
