"""Order-dependent operators that stay balanced under skew.

Three operators need a global order: dense row ids, a running mean per driver,
and the as-of weather lookup. The obvious windows (``row_number()`` over the
whole table, ``avg`` partitioned by driver, ``last`` over one track) put a whole
key into one task, and a hot driver or a single track may hold a third of all
rows. Instead every operator here works on *chunks*:

1. ``number_rows`` range-partitions on a unique sort key, so each partition is
   a contiguous slice of the global order whatever the key skew. Each partition
   is cut into chunks of at most ``2 ** CHUNK_BITS`` rows, so a chunk stays small
   however few partitions a large table has. Dense ids come from the positions in
   a chunk plus a prefix sum over the (tiny) chunk counts.
2. Per-chunk work uses windows partitioned by the chunk (and the group key), so
   no window group is larger than a chunk.
3. What a chunk needs from earlier chunks -- a count, a running total, the
   latest weather -- comes from a small table of one row per chunk (and key),
   combined by a window over chunks. It enters the per-chunk window as *carry
   rows* sorted before the chunk's own rows, so the one exchange by chunk
   feeds everything and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir, local_checkpoint_dir

CHUNK = "_chunk"
#: A chunk holds at most 2 to this power rows.
CHUNK_BITS = 20


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably so later actions see the same rows.

    Uses ``checkpoint()`` into the cluster's checkpoint folder when one is set,
    which survives executor loss. A local session without one gets a scratch
    checkpoint folder (every task runs on this machine). A cluster session
    without a checkpoint folder is an error: rows recomputed after a lost executor
    could be numbered differently.
    """
    if checkpoint_dir(df.sparkSession) or local_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def order_partitions(df: DataFrame, partitions: int | None = None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, order: list[str | Column], id_col: str = "id",
                partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """Add dense ids 1..N in the given order, plus the chunk column ``_chunk``.

    ``order`` must be unique per row; ties would make ids arbitrary. The result
    is materialised (see ``cut_lineage``), so ids are stable across actions.

    With ``distinct``, whole-row copies (redelivered messages) are dropped on the
    way. Copies share their sort key, so they land in the same range partition:
    the de-duplication runs inside each partition and adds no shuffle.
    """
    n = order_partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order)
    if distinct:
        ranged = ranged.distinct()
    ranged = ranged.sortWithinPartitions(*order)
    # The position has the partition in its upper bits and the row in its lower 33, so chunks keep the order.
    tagged = cut_lineage(ranged.select("*", F.monotonically_increasing_id().alias("_pos")))
    tagged = tagged.withColumn(CHUNK, F.shiftright("_pos", CHUNK_BITS))
    # One count per chunk, that is one for about a million rows: it is read back
    # once and broadcast as a local table instead of being recomputed by every
    # branch that reads the numbered rows.
    counts = sorted((r[0], r[1]) for r in tagged.groupBy(CHUNK).agg(F.count(F.lit(1))).collect())
    bases, total = [], 0
    for chunk, n in counts:
        bases.append((chunk, total))
        total += n
    base_table = df.sparkSession.createDataFrame(bases, f"{CHUNK} long, _base long")
    position = F.col("_pos") - F.shiftleft(F.col(CHUNK), CHUNK_BITS)
    return (tagged.join(F.broadcast(base_table), CHUNK)
            .withColumn(id_col, (F.col("_base") + position + 1).cast("long"))
            .drop("_pos", "_base"))


def _prior(frame_keys: list[str]) -> Window:
    """Rows of earlier chunks (for the same keys), in chunk order."""
    return Window.partitionBy(*frame_keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)


def running_mean(numbered: DataFrame, keys: list[str], value: str, out: str,
                 order_col: str = "id", count_out: str | None = None,
                 sum_out: str | None = None, initial: DataFrame | None = None) -> DataFrame:
    """Mean of ``value`` over each key's rows up to and including this one.

    ``numbered`` comes from ``number_rows``. Keys compare exactly and a null key
    is a key of its own (window and grouping semantics). A hot key is spread
    over every chunk it appears in, so no task holds more than one chunk of it.

    What a key's rows in a chunk inherit from earlier chunks enters as one
    *carry row* per (chunk, key), sorted before the chunk's rows, so a single
    exchange by chunk feeds the window and no join is needed.

    ``initial`` holds totals from before these rows (``keys``, ``speed_sum``,
    ``n``), for example a stream's state after its previous micro-batch; it
    counts as a chunk before all others.
    """
    part = [CHUNK] + keys
    per_chunk = numbered.groupBy(*part).agg(F.sum(value).alias("_csum"), F.count(F.lit(1)).alias("_ccnt"))
    if initial is not None:
        start = initial.select(F.lit(-1).alias(CHUNK), *keys, F.col("speed_sum").alias("_csum"),
                               F.col("n").alias("_ccnt"))
        # Keys absent from these rows only yield a carry row for chunk -1, which
        # is dropped below; present keys see it as their earliest chunk.
        per_chunk = per_chunk.unionByName(start)
    carry = per_chunk.select(
        *part,
        F.coalesce(F.sum("_csum").over(_prior(keys)), F.lit(0.0)).alias("_w_sum"),
        F.coalesce(F.sum("_ccnt").over(_prior(keys)), F.lit(0)).cast("long").alias("_w_cnt"),
        F.lit(True).alias("_carry"))
    rows = numbered.select("*", F.col(value).cast("double").alias("_w_sum"), F.lit(1).cast("long").alias("_w_cnt"),
                           F.lit(False).alias("_carry"))
    carry = carry.where(F.col(CHUNK) >= 0)
    both = rows.unionByName(carry, allowMissingColumns=True)
    upto = (Window.partitionBy(*part).orderBy(F.col("_carry").desc(), order_col)
            .rowsBetween(Window.unboundedPreceding, 0))
    total_sum = F.sum("_w_sum").over(upto)
    total_cnt = F.sum("_w_cnt").over(upto)
    result = both.select("*", (total_sum / total_cnt).alias(out),
                         *([total_cnt.alias(count_out)] if count_out else []),
                         *([total_sum.alias(sum_out)] if sum_out else []))
    return result.where(~F.col("_carry")).drop("_w_sum", "_w_cnt", "_carry")


def asof_latest(left: DataFrame, right: DataFrame, values: list[str], out: str = "_asof",
                by: str | None = None, ts: str = "ts",
                left_tiebreak: tuple[str, ...] = ("feed_partition", "feed_offset"),
                right_tiebreak: tuple[str, ...] = ("feed_offset", "feed_partition"),
                partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """Attach to each left row the latest right row at or before its time.

    "Latest" is the greatest ``(ts, *right_tiebreak)`` among right rows with
    ``ts`` at or before the left row's ``ts``; a right row at the same time
    counts. The right row's ``values`` are attached as one struct column ``out``
    (null when there is none), so a null value never falls back to an older row.
    With ``by``, only right rows with an equal, non-null key count.

    Left and right are unioned and numbered in one global order, with right rows
    first on equal times. Each chunk carries the latest right row forward; its
    starting value, the last right row of earlier chunks, enters as a carry row.
    """
    left_cols = left.columns
    numbered = _number_sides(left, right, values, by, ts, left_tiebreak, right_tiebreak, partitions, distinct)
    group = [CHUNK] + ([by] if by else [])
    # One row per (chunk, key) present on either side: the key's last right value
    # in that chunk (null when it has none). The carry of a chunk is the last
    # non-null value of the chunks before it, for the same key.
    per_group = numbered.groupBy(*group).agg(
        F.max_by("_val", F.when(F.col("_side") == 0, F.col("_gid"))).alias("_cval"))
    carry = per_group.select(*group, F.last("_cval", ignorenulls=True).over(_prior([by] if by else []))
                             .alias("_val"), F.lit(0).cast("long").alias("_gid"), F.lit(0).alias("_side"))
    both = numbered.unionByName(carry, allowMissingColumns=True)
    upto = Window.partitionBy(*group).orderBy("_gid").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn(out, F.last("_val", ignorenulls=True).over(upto))
            .where(F.col("_side") == 1).select(*left_cols, out))


def _number_sides(left: DataFrame, right: DataFrame, values: list[str], by: str | None, ts: str,
                  left_tiebreak, right_tiebreak, partitions: int | None, distinct: bool = False) -> DataFrame:
    """Union left (side 1) and right (side 0) rows and number them in one order."""
    val_type = right.select(F.struct(*values)).schema[0].dataType
    lpart = left.select("*", F.lit(1).alias("_side"),
                        F.col(left_tiebreak[0]).cast("long").alias("_t1"),
                        F.col(left_tiebreak[1]).cast("long").alias("_t2"),
                        F.lit(None).cast(val_type).alias("_val"))
    rsel = right.where(F.col(by).isNotNull()) if by else right
    rpart = rsel.select(F.col(ts).alias(ts), *([F.col(by).alias(by)] if by else []),
                        F.lit(0).alias("_side"),
                        F.col(right_tiebreak[0]).cast("long").alias("_t1"),
                        F.col(right_tiebreak[1]).cast("long").alias("_t2"),
                        F.struct(*values).alias("_val"))
    union = lpart.unionByName(rpart, allowMissingColumns=True)
    order = ([by] if by else []) + [ts, "_side", "_t1", "_t2"]
    return number_rows(union, order, id_col="_gid", partitions=partitions, distinct=distinct)


def ordered_enrichment(readings: DataFrame, weather: DataFrame, values: list[str], key: str, measure: str,
                       id_col: str = "id", mean_col: str = "rolling_avg_speed", asof_col: str = "_wx",
                       ts: str = "ts", partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """Row ids, running means per key and the latest weather in one ordered pass.

    Readings and weather are numbered together once. Per chunk, one exchange
    feeds three windows: the count of readings so far (the id), the key's
    running total and count, and the latest weather. Their starting values from
    earlier chunks enter as carry rows: one per chunk (readings before it and
    the last weather before it) and one per (chunk, key).
    """
    cols = readings.columns
    numbered = _number_sides(readings, weather, values, None, ts, ("feed_partition", "feed_offset"),
                             ("feed_offset", "feed_partition"), partitions, distinct)
    val_type = numbered.schema["_val"].dataType
    per_chunk = numbered.groupBy(CHUNK).agg(
        F.sum("_side").alias("_creads"),
        F.max_by("_val", F.when(F.col("_side") == 0, F.col("_gid"))).alias("_cval"))
    chunk_carry = per_chunk.select(
        CHUNK,
        F.coalesce(F.sum("_creads").over(_prior([])), F.lit(0)).cast("long").alias("_w_reads"),
        F.last("_cval", ignorenulls=True).over(_prior([])).alias("_val"),
        F.lit(0).alias("_side"), F.lit(True).alias("_carry"))
    per_key = (numbered.where(F.col("_side") == 1).groupBy(CHUNK, key)
               .agg(F.sum(measure).alias("_csum"), F.count(F.lit(1)).alias("_ccnt")))
    key_carry = per_key.select(
        CHUNK, key,
        F.coalesce(F.sum("_csum").over(_prior([key])), F.lit(0.0)).alias("_w_sum"),
        F.coalesce(F.sum("_ccnt").over(_prior([key])), F.lit(0)).cast("long").alias("_w_cnt"),
        F.lit(1).alias("_side"), F.lit(True).alias("_carry"))
    rows = numbered.select(
        "*", F.col("_side").cast("long").alias("_w_reads"),
        F.when(F.col("_side") == 1, F.col(measure).cast("double")).alias("_w_sum"),
        F.col("_side").cast("long").alias("_w_cnt"), F.lit(False).alias("_carry"))
    both = (rows.unionByName(chunk_carry, allowMissingColumns=True)
            .unionByName(key_carry, allowMissingColumns=True)
            .withColumn("_val", F.col("_val").cast(val_type)))
    in_chunk = (Window.partitionBy(CHUNK).orderBy(F.col("_carry").desc(), "_gid")
                .rowsBetween(Window.unboundedPreceding, 0))
    in_key = (Window.partitionBy(CHUNK, "_side", key).orderBy(F.col("_carry").desc(), "_gid")
              .rowsBetween(Window.unboundedPreceding, 0))
    out = both.select(
        "*",
        F.sum("_w_reads").over(in_chunk).cast("long").alias(id_col),
        F.last("_val", ignorenulls=True).over(in_chunk).alias(asof_col),
        (F.sum("_w_sum").over(in_key) / F.sum("_w_cnt").over(in_key)).alias(mean_col))
    return out.where((F.col("_side") == 1) & ~F.col("_carry")).select(*cols, id_col, mean_col, asof_col)
