"""Current state of re-delivered reports: latest version per line, restatements, upserts.

A report may be delivered again, identically (a duplicate delivery) or with changed
counts (a restatement), and deliveries arrive in any order.  The current state keeps, for
each report line ``(report_id, line_no)``, the row with the greatest ``reported_at``.
Rows equal in ``(report_id, line_no, reported_at)`` are copies, so the choice among them
does not matter.

The latest row is picked with ``row_number()`` over a window per report line, filtered
to the first row: Spark plans this with a per-task group limit before the shuffle, so a
line delivered many times is reduced inside each map task.  Ties on ``reported_at`` are
broken by the other columns, so the pick is deterministic even for rows that are not
exact copies.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroute.operators import commits
from skyroute.workspace import materialize

LINE_KEY = ("report_id", "line_no")
VERSION_COLUMN = "reported_at"


def _latest_first(df: DataFrame, keys: Sequence[str], version: str) -> WindowSpec:
    """The rows of each key from the greatest ``version`` down, ties by the other columns."""
    others = [c for c in df.columns if c not in keys and c != version]
    return Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in others])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    version: str = VERSION_COLUMN,
) -> DataFrame:
    """For each key the row with the greatest ``version``; all columns kept, in order."""
    rank = F.row_number().over(_latest_first(df, keys, version))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def first_and_last(
    df: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    version: str = VERSION_COLUMN,
    carry: Sequence[str] = (),
    value: str = "count",
) -> DataFrame:
    """Earliest and latest version of each key in one aggregate.

    Output: ``*keys, first_<version>, last_<version>, first_<value>, last_<value>`` and the
    ``carry`` columns taken from the latest row.
    """
    first = F.min(F.struct(F.col(version).alias("v"), F.col(value).alias("x")))
    last = F.max(
        F.struct(F.col(version).alias("v"), F.col(value).alias("x"), *[F.col(c) for c in carry])
    )
    agg = df.groupBy(*keys).agg(first.alias("_first"), last.alias("_last"))
    return agg.select(
        *keys,
        F.col("_first.v").alias(f"first_{version}"),
        F.col("_last.v").alias(f"last_{version}"),
        F.col("_first.x").alias(f"first_{value}"),
        F.col("_last.x").alias(f"last_{value}"),
        *[F.col(f"_last.{c}").alias(c) for c in carry],
    )


def restatement_diffs(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Report lines whose first and latest deliveries differ in time and in count.

    Null against a value is a change; null against null is not.
    """
    fl = first_and_last(df, carry=carry)
    changed = (F.col("first_reported_at") != F.col("last_reported_at")) & ~F.col(
        "first_count"
    ).eqNullSafe(F.col("last_count"))
    return fl.where(changed)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls compare equal, text compares exactly.

    Rows are spread by their values first.  Few rows repeat, so collecting distinct ones while the
    input is read would only hold most of a file's rows in memory.
    """
    return df.repartition(*df.columns).distinct()


# ---------------------------------------------------------------------------------------
# Persistent current-state table
# ---------------------------------------------------------------------------------------

MERGE_PARTITION = "merge"
BUCKET_PARTITION = "key_bucket"
# 1 for a row that became current with a merge, -1 for the row that it replaced.
SIGN = "sign"
# Which of several merges that are worked out together a delivery belongs to.
RUN = "merge_run"
# Hash buckets of a new current-state table; a table keeps the number it was made with.
DEFAULT_BUCKETS = 64
# Delivered rows that one task of a merge sorts and writes at most, about 150 MB in memory.
ROWS_PER_TASK = 1_000_000
# Up to so many delivered reports are sent to every task that reads held rows, about 100 MB; more are joined by a shuffle.
SENT_TO_ALL = 2_000_000
# Tasks to which a shuffle deals rows straight into files; with more it gathers and sorts them in memory first.
DEALT_AT_ONCE = 200


def _read_merges(spark: SparkSession, target: str, schema: T.StructType, merges: Sequence[str]) -> DataFrame:
    """What the given merges changed: their rows with ``sign``, ``merge`` and ``key_bucket``."""
    stored = T.StructType([
        *schema.fields, T.StructField(SIGN, T.IntegerType()), T.StructField(MERGE_PARTITION, T.StringType()), T.StructField(BUCKET_PARTITION, T.IntegerType())])
    if not merges:
        return spark.createDataFrame([], stored)
    root = target.rstrip("/")
    paths = [f"{root}/{MERGE_PARTITION}={merge}/{BUCKET_PARTITION}=*" for merge in merges]  # as one list, looked through at once
    return spark.read.schema(stored).option("basePath", root).parquet(*paths).select(*stored.fieldNames())


def read_current(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame | None:
    """The current state of a current-state table, or None when nothing was merged yet.

    The last commit names the merges that count.  Each holds only what it changed, so once a merge has
    replaced rows, the latest row of each key is picked while reading.
    """
    number, state = commits.latest(spark, target)
    if not number:
        return None
    rows = _read_merges(spark, target, schema, state["merges"]).where(F.col(SIGN) == 1).select(*schema.fieldNames())
    return latest_per_key(rows, state["keys"], state["version"]) if state["replaced"] else rows


def changes_since(spark: SparkSession, target: str, schema: T.StructType, seen: int, by_merge: bool = False) -> tuple[DataFrame, int]:
    """What became of a current-state table since its first ``seen`` changes, and their number now.

    Rows that became current have ``sign`` 1 and those they replaced -1, so sums of signed values
    tell how totals changed, whatever merges lie in between.  A new reader has seen 0.  With ``by_merge``
    a column ``merge`` tells the changes of several merges apart, so that one read serves them all.
    """
    merges = commits.latest(spark, target)[1].get("merges", [])
    return _read_merges(spark, target, schema, merges[seen:]).drop(BUCKET_PARTITION, *[] if by_merge else [MERGE_PARTITION]), len(merges)


def key_bucket(columns: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    """The hash bucket of a row, from ``columns`` (a stable 64-bit hash modulo ``buckets``)."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def _delivered_again(rows: DataFrame, group: Column, delivered: DataFrame, groups: int, how: str = "inner") -> DataFrame:
    """The rows once for each run of ``delivered`` that compares them: their own, and later ones that deliver their ``group`` again.

    ``delivered`` has ``groups`` rows.  Unless there are very many, they go to the other rows, which then stay
    where they are.  Rows that only share a hash do no harm: a held row without a delivery for its key stays as it is.
    With ``how`` "left", rows of groups that are not in ``delivered`` are kept for their own run.
    """
    wanted = delivered.select("_group", F.col(RUN).alias("_in"))
    is_due = F.col(RUN).isNull() | (F.col(RUN) <= F.col("_in"))
    found = rows.join(F.broadcast(wanted) if groups <= SENT_TO_ALL else wanted, (group == F.col("_group")) & is_due, how)
    held = F.col(RUN).isNull() | F.coalesce(F.col(RUN) < F.col("_in"), F.lit(False))
    return found.withColumn("_held", held).withColumn(RUN, F.coalesce("_in", RUN)).drop("_group", "_in")


def _tasks(sizes: Sequence[int], shared: int) -> tuple[list[int], list[int], int]:
    """For buckets of these sizes the first task of each, the number of its tasks, and the number of all tasks.

    A large bucket is split among several tasks, so that none has more to sort than fits in its memory.
    Buckets that follow each other share a task up to ``shared`` rows.
    """
    first, split, task, filled = [], [], -1, shared + 1
    for size in sizes:
        if filled + size > shared or not shared:
            task, filled = task + 1, 0
        first.append(task)
        split.append(max(1, -(-size // ROWS_PER_TASK)))
        task, filled = task + split[-1] - 1, filled + size
    return first, split, task + 1


def _changes(
    spark: SparkSession, root: str, merges: Sequence[str], deliveries: DataFrame, keys: Sequence[str], version: str,
    bucket_by: Sequence[str], buckets: int,
) -> Iterator[tuple[list[int], DataFrame]]:
    """What merging ``deliveries`` changes, with one merge for each value of their ``merge_run``, in ascending order.

    Yields runs and their changes: rows that become current with ``sign`` 1, those they replace with -1.  As many
    runs come together as one shuffle can deal out without gathering its rows in memory.
    """
    bucket, group = key_bucket(bucket_by, buckets), F.xxhash64(*bucket_by)
    # Written first, so that sizes are known before any row moves.
    delivered = deliveries.groupBy(RUN, group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    runs_of_group = Window.partitionBy("_group").orderBy(RUN)
    before = F.coalesce(F.sum("_rows").over(runs_of_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    repeated = (before > 0) | F.lead(RUN).over(runs_of_group).isNotNull()
    delivered = materialize(delivered.withColumns({"_before": before, "_repeated": repeated}), f"{root}/_delivered/{uuid.uuid4().hex}")
    sizes = {(run, b): n for run, b, *n in delivered.groupBy(RUN, F.pmod("_group", F.lit(buckets)).cast("int")).agg(
        F.sum(F.col("_rows") + F.col("_before")), F.count(F.lit(1)), F.count_if("_repeated")).collect()}  # at most `buckets` a run
    left = sorted({run for run, _ in sizes}) or [0]
    # How many rows of earlier merges are delivered again is not known, so with these no buckets share a task.
    shared = ROWS_PER_TASK // 4 if len(left) > 1 and not merges else 0
    while left:
        for some in range(len(left), 0, -1):
            runs = left[:some]
            first, split, tasks = _tasks([sizes.get((run, b), (0, 0))[0] for run in runs for b in range(buckets)], shared)
            if tasks <= DEALT_AT_ONCE:
                break
        left = left[some:]
        own = F.col(RUN).between(runs[0], runs[-1])
        groups, repeats = (sum(n[i] for (run, _), n in sizes.items() if run in runs) for i in (1, 2))
        # A run is compared with what it finds in the table: rows of the runs before it and of earlier merges.
        if repeats:
            so_far = deliveries.where(F.col(RUN) <= runs[-1])  # read once for both
            rows = _delivered_again(so_far, group, delivered.where(own & F.col("_repeated")), repeats, "left").where(own)
        else:
            rows = deliveries.where(own).withColumn("_held", F.lit(False))
        if groups and merges:
            stored = _read_merges(spark, root, deliveries.drop(RUN).schema, merges)
            stored = stored.where((F.col(SIGN) == 1) & F.col(BUCKET_PARTITION).isin(sorted({b for run, b in sizes if run in runs})))
            stored = stored.withColumn(RUN, F.lit(None).cast("int")).select(*deliveries.columns)
            rows = _delivered_again(stored, group, delivered.where(own), groups).unionByName(rows)
        # Rows move once, which also brings the versions of a key together.
        place = ((F.array_position(F.lit(runs), F.col(RUN)) - 1) * buckets + bucket).cast("int")
        task = (F.lit(first)[place] + F.pmod(F.hash(*keys), F.lit(split)[place])).cast("int")
        rows = rows.withColumn(BUCKET_PARTITION, bucket).withColumn("_task", task).repartitionById(tasks, "_task")
        yield runs if sizes else [], _changed(rows, [RUN] if len(runs) > 1 else [], keys, version)


def _changed(rows: DataFrame, run: Sequence[str], keys: Sequence[str], version: str) -> DataFrame:
    """Of delivered rows and those ``_held`` before, the ones that become current or give way."""
    # Of rows equal in everything else, the one held already comes first, so it does not count as replaced.
    newest = _latest_first(rows.drop(RUN), [*run, BUCKET_PARTITION, "_task", *keys], version)
    so_far = newest.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.withColumn("_rank", F.row_number().over(newest)).withColumn("_held_rank", F.count_if("_held").over(so_far))
    gave_way = (F.col("_held_rank") == 1) & (F.col("_rank") > 1)  # was current until now
    changed = ranked.where(F.when(F.col("_held"), gave_way).otherwise(F.col("_rank") == 1))
    return changed.withColumn(SIGN, F.when(F.col("_held"), -1).otherwise(1)).drop("_rank", "_held_rank", "_held", "_task")


@dataclass(frozen=True)
class Merge:
    """What one merge did: its commit number, new keys, and keys whose row gave way to a later one.

    ``name`` is its ``merge`` in the table's changes.
    """

    number: int
    inserted: int
    replaced: int
    name: str = field(default="", compare=False)


@dataclass(frozen=True)
class PreparedMerge:
    """A merge whose changes are written already; it holds if it becomes the table's commit ``number``."""

    number: int
    folder: str
    current: int
    replaced: int


def _table(spark: SparkSession, target: str, keys: Sequence[str], bucket_by: Sequence[str], buckets: int) -> tuple[int, dict]:
    """The last commit of the table at ``target``, once it is known to suit a merge with these settings."""
    if not set(bucket_by) <= set(keys):
        raise ValueError("bucket_by must be a subset of keys")
    number, state = commits.latest(spark, target)
    if number and state["buckets"] != buckets:
        raise ValueError(f"{target} has {state['buckets']} buckets, not {buckets}")
    return number, state


def prepare_merges(
    spark: SparkSession,
    target: str,
    deliveries: DataFrame,
    run: Column,
    keys: Sequence[str] = LINE_KEY,
    version: str = VERSION_COLUMN,
    bucket_by: Sequence[str] = ("report_id",),
    buckets: int = DEFAULT_BUCKETS,
) -> dict[int, PreparedMerge]:
    """Work out the merges of many runs at once: one for each value of the whole number ``run``, ascending.

    Merging run after run would read all ``deliveries`` and the growing table for every run.  Here they are
    read together, and each run is compared with what the runs before it leave in the table.  The table itself
    changes only when ``merge_latest`` is given the prepared merges, in their order.
    """
    number, state = _table(spark, target, keys, bucket_by, buckets)
    root, prepared = target.rstrip("/"), {}
    for runs, changed in _changes(spark, root, state.get("merges", []), deliveries.withColumn(RUN, run), keys, version, bucket_by, buckets):
        folder = f"{root}/_prepared/{uuid.uuid4().hex}"
        changed.write.partitionBy(RUN, BUCKET_PARTITION).parquet(folder)
        written = spark.read.schema(f"{SIGN} int, {RUN} int").parquet(folder).groupBy(RUN)
        counts = {value: n for value, *n in written.agg(F.count_if(F.col(SIGN) == 1), F.count_if(F.col(SIGN) == -1)).collect()}
        for value in runs:
            prepared[value] = PreparedMerge(number + len(prepared) + 1, f"{folder}/{RUN}={value}", *counts.get(value, (0, 0)))
    return prepared


def merge_latest(
    spark: SparkSession,
    target: str,
    deliveries: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    version: str = VERSION_COLUMN,
    bucket_by: Sequence[str] = ("report_id",),
    buckets: int = DEFAULT_BUCKETS,
    prepared: PreparedMerge | None = None,
) -> Merge:
    """Merge ``deliveries`` into the current-state table at ``target``.

    New keys are inserted and a key's row is replaced only by a row with a greater
    ``version``, so an earlier delivery never overwrites a later one whatever the merge
    order, and merging the same deliveries again gives the same content.

    Rows are spread over ``buckets`` hash buckets of the ``bucket_by`` columns (a subset
    of ``keys``, so a key lives in one bucket).  A merge writes only what it changes, in a folder
    of its own: the rows that become current and those they replace.  Of the rows held already it
    moves only those that share their ``bucket_by`` values with a delivery.  The commit record then
    adds the folder to the table; nothing is deleted.  A merge that is lost half-way leaves the
    previous state current.  If another merge commits meanwhile, this one starts again from the
    new state.  A table made with another number of buckets is refused.

    What ``prepare_merges`` has worked out for these deliveries is taken as it is, unless another merge
    has changed the table since.
    """
    number, state = _table(spark, target, keys, bucket_by, buckets)
    merges, merge, root = state.get("merges", []), uuid.uuid4().hex, target.rstrip("/")
    folder = f"{root}/{MERGE_PARTITION}={merge}"
    if prepared and prepared.number == number + 1:
        current, replaced = prepared.current, prepared.replaced
        if current:
            commits.move(spark, prepared.folder, folder)
    else:
        (_, changed), = _changes(spark, root, merges, deliveries.withColumn(RUN, F.lit(0)), keys, version, bucket_by, buckets)
        counted = Observation()
        changed.drop(RUN).observe(counted, F.count_if(F.col(SIGN) == 1).alias("current"), F.count_if(F.col(SIGN) == -1).alias("replaced")).write.partitionBy(
            BUCKET_PARTITION).parquet(folder)
        current, replaced = counted.get["current"], counted.get["replaced"]
    try:
        commits.commit(spark, target, number + 1, {
            "buckets": buckets, "keys": list(keys), "version": version, "merges": merges + [merge] * (current > 0),
            "replaced": state.get("replaced", 0) + replaced})
    except commits.CommitConflict:
        return merge_latest(spark, target, deliveries, keys, version, bucket_by, buckets)
    return Merge(number + 1, current - replaced, replaced, merge)
