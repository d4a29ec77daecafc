"""Keyed-table maintenance: upserts, surrogate ids, constraint checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.workspace import stored


class DuplicateKeyError(ValueError):
    """An incoming batch repeats a key."""


def assert_unique(df: DataFrame, keys) -> None:
    """Raise :class:`DuplicateKeyError` when a key occurs twice in ``df``."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"repeated key {tuple(dup[0][k] for k in keys)}")


def upsert(target: DataFrame, incoming: DataFrame, keys, update_cols) -> DataFrame:
    """The target after applying ``incoming``: new keys inserted, listed columns updated.

    A full outer join on the keys with a presence marker, so an incoming NULL
    overwrites the stored value; columns off the update list keep the stored
    value for existing keys.  The caller checks ``incoming`` for repeated keys
    and writes the result as a new version.
    """
    keys = list(keys)
    cols = target.columns
    t = target.withColumn("_in_target", F.lit(True))
    b = incoming.select(*[F.col(c).alias(f"_new_{c}") if c not in keys else F.col(c) for c in cols]) \
        .withColumn("_in_batch", F.lit(True))
    j = t.join(b, keys, "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_batch"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("_in_target"), F.col(c)).otherwise(F.col(f"_new_{c}")).alias(c))
    return j.select(*out)


#: Copies of one row that are numbered in one go.
COPIES = 10_000


def _copies(contents: DataFrame, cols) -> DataFrame:
    """Every row of ``contents`` ``_n`` times, numbered from 1 in ``_copy``.

    Many copies of one row are dealt to all tasks in runs of ``COPIES``.
    """
    def run(start: Column, length: Column) -> Column:
        return F.explode(F.sequence(start, start + length - 1)).alias("_copy")

    one = F.lit(1).cast("bigint")
    few = contents.where(F.col("_n") <= COPIES).select(*cols, run(one, F.col("_n")))
    parts = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.explode(F.sequence(one, F.col("_n"), F.lit(COPIES).cast("bigint"))).alias("_start")
    many = contents.where(F.col("_n") > COPIES).select(*cols, "_n", starts).repartition(parts)
    return few.unionByName(many.select(*cols, run(F.col("_start"), F.least(F.lit(COPIES), F.col("_n") - F.col("_start") + 1))))


def assign_row_ids(df: DataFrame, out: str = "id", bits: int = 64) -> DataFrame:
    """Add a surrogate id that no two rows share, made of the row's content and copy number.

    Rows are counted per content once and stored, so a huge group of identical
    rows shrinks before it is shuffled.  Copy ``k`` of a content gets a hash of
    both, which does not depend on partitioning, time zone or other rows.  Hashes
    of ``bits`` bits can collide: all ids are counted, and of rows that share one
    the first by content keeps it while the others try further hashes until they
    find an id that no row has.
    """
    cols = df.columns
    contents = stored(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")), "row_contents")
    # the hash passes over NULLs, so their places are hashed as well
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in cols])

    def ident(*more: Column) -> Column:
        return F.shiftright(F.xxhash64(*[F.col(c) for c in cols], missing, F.col("_copy"), *more), 64 - bits)

    rows = _copies(contents, cols).withColumn(out, ident())
    shared = stored(rows.groupBy(out).count().where("count > 1").select(out), "shared_row_ids")
    if shared.isEmpty():
        return rows.drop("_copy")
    first = F.row_number().over(Window.partitionBy(out).orderBy(*cols, "_copy")) == 1
    moved = stored(rows.join(shared, out, "left_semi").withColumn("_first", first).where("not _first"), "moved_rows")
    waiting, settled = moved, []
    while not waiting.isEmpty():
        tried = waiting.withColumn(out, ident(F.lit(len(settled) + 1)))
        taken = reduce(DataFrame.union, [t.select(out) for t in (rows, *settled)])
        taken = taken.join(tried.select(out), out, "left_semi").distinct().withColumn("_taken", F.lit(True))
        tried = stored(tried.withColumn("_first", first).join(taken, out, "left")
                       .withColumn("_free", F.col("_first") & F.col("_taken").isNull()), "moved_rows")
        free, waiting = (tried.where(c).select(*cols, "_copy", out) for c in ("_free", "not _free"))
        settled.append(free)
    gone = moved.select(*[F.col(c).alias(f"_gone_{i}") for i, c in enumerate([*cols, "_copy"])])
    same = [F.col(c).eqNullSafe(F.col(f"_gone_{i}")) for i, c in enumerate([*cols, "_copy"])]
    return reduce(DataFrame.unionByName, [rows.join(gone, same, "left_anti"), *settled]).select(*cols, out)


def check_constraints(df: DataFrame, not_null=(), max_length=(), unique_key=()) -> DataFrame:
    """Violation counts per rule and column: ``(rule, column_name, violations)``.

    ``not_null`` counts NULLs; ``max_length`` is ``[(column, n), ...]`` and
    counts texts longer than ``n`` characters (NULL never violates);
    ``unique_key`` counts rows minus distinct keys.  Every rule is reported,
    also at zero.
    """
    exprs, labels = [], []
    for c in not_null:
        exprs.append(F.count_if(F.col(c).isNull()))
        labels.append(("not_null", c))
    for c, n in max_length:
        exprs.append(F.count_if(F.char_length(F.col(c)) > F.lit(n)))
        labels.append(("max_length", c))
    rows = df.agg(*[e.alias(f"r{i}") for i, e in enumerate(exprs)])
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"),
                 F.col(f"r{i}").cast("bigint").alias("violations"))
        for i, (r, c) in enumerate(labels)])).alias("s")).select("s.*")
    if unique_key:
        keys = list(unique_key)
        dup = df.groupBy(*keys).count().agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("violations"))
        dup = dup.select(F.lit("duplicate_load_key").alias("rule"),
                         F.lit(",".join(keys)).alias("column_name"), "violations")
        stacked = stacked.unionByName(dup)
    return stacked
