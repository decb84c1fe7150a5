"""Reproducible hold-out splits, folds and group splits.

Exact split sizes need the k-th smallest hash, not a per-row coin flip.  We
find it by distributed selection (``kth_smallest``): approximate quantiles
narrow the search to a thin band of values, exact counts fix the offset, and
only a band small enough for one ordered take is ever sorted.  The split itself
is then a comparison against that one threshold tuple, a narrow projection
with no join and no window over the whole table, so it is the same on any
partitioning and needs no single-partition sort even when one class or group
holds most of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.hashing import hash32

EXACT_LIMIT = 200_000
#: Rows in a slot of hashes, on average.
SLOT_ROWS = 10_000
#: With no more classes than this, their thresholds are sent to the rows instead of gathering the rows by class.
FEW_CLASSES = 100_000


def kth_smallest(df: DataFrame, cols: list[str], k: int, rel_err: float = 1e-3, exact_limit: int = EXACT_LIMIT):
    """The k-th smallest (1-based) row of ``df`` ordered by ``cols``, as a Row of those columns."""
    if k < 1:
        raise ValueError("k must be at least 1")
    cur = df.select(*cols)
    kk = k
    first = F.col(cols[0])
    while True:
        n = cur.count()
        if kk > n:
            raise ValueError(f"k={kk} exceeds the {n} rows left")
        if n <= exact_limit:
            return cur.orderBy(*cols).offset(kk - 1).limit(1).collect()[0]
        q = kk / n
        lo, hi = cur.approxQuantile(cols[0], [max(0.0, q - 3 * rel_err), min(1.0, q + 3 * rel_err)], rel_err)
        below = cur.filter(first < lo).count()
        band = cur.filter((first >= lo) & (first <= hi))
        if below == 0 and lo == hi:
            # every remaining row shares the first column; order by the rest
            if len(cols) == 1:
                return cur.limit(1).collect()[0]
            inner = kth_smallest(band.drop(cols[0]), cols[1:], kk, rel_err, exact_limit)
            return _merge_row(cols, lo, inner)
        kk -= below
        # each turn settles at least the least value left, so ties can't stall the search
        ties = band.filter(first == lo).count()
        if kk <= ties:
            cur = band.filter(first == lo)
        else:
            kk -= ties
            cur = band.filter(first > lo)


def _merge_row(cols, first_value, inner_row):
    from pyspark.sql import Row
    values = {cols[0]: first_value, **inner_row.asDict()}
    return Row(**{c: values[c] for c in cols})


def tuple_le(cols: list[str], row) -> Column:
    """Lexicographic ``(cols) <= row`` as a column expression."""
    expr = F.col(cols[-1]) <= F.lit(row[cols[-1]])
    for c in reversed(cols[:-1]):
        expr = (F.col(c) < F.lit(row[c])) | ((F.col(c) == F.lit(row[c])) & expr)
    return expr


def hash_split(df: DataFrame, key: str, seed: int | str, holdout: float, part_col: str = "part",
               holdout_name: str = "valid", keep_name: str = "train", rounding: str = "ceil") -> DataFrame:
    """Exactly ``ceil(holdout * n)`` rows (``floor`` if asked) go to the hold-out.

    The hold-out holds the rows with the smallest ``(hash32(seed, key), key)``.
    """
    hashed = df.withColumn("_h", hash32(seed, key))
    n = hashed.count()
    k = math.ceil(holdout * n) if rounding == "ceil" else math.floor(holdout * n)
    if k <= 0:
        return hashed.withColumn(part_col, F.lit(keep_name)).drop("_h")
    thr = kth_smallest(hashed, ["_h", key], k)
    return hashed.withColumn(part_col, F.when(tuple_le(["_h", key], thr), F.lit(holdout_name))
                             .otherwise(F.lit(keep_name))).drop("_h")


def stratified_split(df: DataFrame, key: str, label: str, seed: int | str, holdout: float,
                     part_col: str = "part") -> DataFrame:
    """Per class of n rows, exactly ``ceil(holdout * n)`` rows are held out.

    Rows are counted by class and slot of the hash.  Only the slot in which a
    class reaches its share is ranked, so neither many classes nor a class that
    holds most rows gather in one task.
    """
    hashed = df.withColumn("_h", hash32(seed, key))
    n, classes = hashed.agg(F.count("*"), F.approx_count_distinct(label)).first()
    slots = max(1, n // SLOT_ROWS)
    placed = hashed.select(F.col(label).alias("_class"), "_h", F.col(key).alias("_key"), F.floor(F.col("_h") * slots / 2 ** 32).alias("_slot"))
    of_class = Window.partitionBy("_class")
    sizes = placed.groupBy("_class", "_slot").agg(F.count("*").alias("held")).withColumns({
        "share": F.ceil(F.lit(float(holdout)) * F.sum("held").over(of_class)), "reached": F.sum("held").over(of_class.orderBy("_slot"))})
    edge = sizes.where("share <= reached and share > reached - held").select(
        F.col("_class").alias("_c"), F.col("_slot").alias("_s"), (F.col("share") - F.col("reached") + F.col("held")).alias("still"))
    ranked = placed.join(edge, F.col("_class").eqNullSafe(F.col("_c")) & F.col("_slot").eqNullSafe(F.col("_s"))).withColumn(
        "place", F.row_number().over(of_class.orderBy("_h", "_key")))
    last = ranked.where("place = still").select("_c", F.col("_h").alias("_last_h"), F.col("_key").alias("_last_key"))
    last = F.broadcast(last) if classes <= FEW_CLASSES else last
    held_out = (F.col("_h") < F.col("_last_h")) | ((F.col("_h") == F.col("_last_h")) & (F.col(key) <= F.col("_last_key")))
    return hashed.join(last, F.col(label).eqNullSafe(F.col("_c")), "left").withColumn(
        part_col, F.when(held_out, F.lit("valid")).otherwise(F.lit("train"))).drop("_h", "_c", "_last_h", "_last_key")


def group_split(df: DataFrame, group: str, seed: int | str, train_fraction: float,
                part_col: str = "part") -> DataFrame:
    """Whole groups go to one side; exactly ``floor(train_fraction * G)`` groups train.

    Groups are ranked by ``(hash32(seed, group), group)``; the smallest train.  The
    threshold comes from the distinct groups, so a heavy group costs nothing
    extra and is never gathered into one task.
    """
    groups = df.select(group).where(F.col(group).isNotNull()).distinct().withColumn("_h", hash32(seed, group))
    g = groups.count()
    k = math.floor(train_fraction * g)
    if g >= 2:
        k = min(max(k, 1), g - 1)
    hashed = df.withColumn("_h", hash32(seed, group))
    if k == 0:
        return hashed.withColumn(part_col, F.lit("valid")).drop("_h")
    thr = kth_smallest(groups, ["_h", group], k)
    return hashed.withColumn(part_col, F.when(tuple_le(["_h", group], thr), F.lit("train"))
                             .otherwise(F.lit("valid"))).drop("_h")


def contiguous_folds(df: DataFrame, key: str, k: int = 3, fold_col: str = "fold") -> DataFrame:
    """Rows in ascending ``key`` cut into ``k`` contiguous folds; the first ``n mod k`` are one larger.

    Only the k - 1 boundary keys are located (by distributed selection); each
    row's fold is then a comparison, so no global sort or single-task window runs.
    """
    n = df.count()
    sizes = [n // k + (1 if i < n % k else 0) for i in range(k)]
    bounds = []
    acc = 0
    for s in sizes[:-1]:
        acc += s
        bounds.append(kth_smallest(df, [key], acc)[key] if acc > 0 else None)
    expr = F.lit(k - 1)
    for i in reversed(range(k - 1)):
        if bounds[i] is not None:
            expr = F.when(F.col(key) <= F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return df.withColumn(fold_col, expr.cast("int"))


def tail_split(df: DataFrame, series: list[str], date: str, n_last: int, part_col: str = "part") -> DataFrame:
    """Per series, the ``n_last`` latest distinct dates are 'valid', earlier ones 'train'."""
    from pyspark.sql import Window
    w = Window.partitionBy(*series).orderBy(F.col(date).desc())
    return df.withColumn(part_col, F.when(F.dense_rank().over(w) <= n_last, F.lit("valid")).otherwise(F.lit("train")))


def cutoff_split(df: DataFrame, date: str, cutoff: str, part_col: str = "part") -> DataFrame:
    """Rows on or before ``cutoff`` train; later rows validate."""
    return df.withColumn(part_col, F.when(F.col(date) <= F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("valid")))


def order_statistics(df: DataFrame, col: str, ranks: list[int], rel_err: float = 1e-3,
                     exact_limit: int = EXACT_LIMIT) -> dict[int, float]:
    """Exact k-th smallest non-null values (0-based ``ranks``) of one column, without sorting the column.

    Approximate quantiles bracket every wanted rank in one pass, one more pass
    counts the values below each bracket and the bracket sizes, and only the
    brackets (each about ``6 * rel_err * n`` values) are sorted; brackets that
    are still large are narrowed again.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    out: dict[int, float] = {}
    todo = [(r, vals, r) for r in sorted(set(ranks))]
    while todo:
        nxt = []
        for rank, frame, local in todo:
            n = frame.count()
            if n <= exact_limit:
                out[rank] = frame.orderBy("v").offset(local).limit(1).collect()[0]["v"]
                continue
            q = (local + 1) / n
            lo, hi = frame.approxQuantile("v", [max(0.0, q - 3 * rel_err), min(1.0, q + 3 * rel_err)], rel_err)
            below = frame.where(F.col("v") < lo).count()
            band = frame.where((F.col("v") >= lo) & (F.col("v") <= hi))
            upto = below + frame.where(F.col("v") == lo).count()
            if local < upto:
                out[rank] = lo
                continue
            nxt.append((rank, band.where(F.col("v") > lo), local - upto))
        todo = nxt
    return out


def exact_quantile(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Quantiles with linear interpolation between order statistics at (n - 1) * p (pandas' default rule)."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return [None] * len(probs)
    ranks = []
    for p in probs:
        pos = (n - 1) * p
        ranks += [math.floor(pos), math.ceil(pos)]
    stats = order_statistics(df, col, ranks)
    out = []
    for p in probs:
        pos = (n - 1) * p
        a, b = stats[math.floor(pos)], stats[math.ceil(pos)]
        out.append(a + (b - a) * (pos - math.floor(pos)))
    return out
