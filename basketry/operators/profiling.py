"""Distribution profiles: column profile, histograms, describe, correlation, box stats.

All profiles are aggregates whose output size is fixed by the number of
columns, bins or segments, never by the number of rows.  Per-column
bounds come from scalar subqueries, which Spark merges into a single
aggregate over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = [0.25, 0.5, 0.75]


def exact_quantiles(df: DataFrame, group: str, value: str, probs=QUARTILES,
                    accuracy: int = 10_000, attempts: int = 4) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``group``: (group, q array).

    The p-quantile interpolates between the sorted values at ranks
    floor(p(n-1)) and the next one.  No task ever holds a whole group:

    1. one aggregate gives each group's count and Greenwald-Khanna
       sketch values just below and just above every target rank (the
       sketch is mergeable, so this is a map-side partial aggregate);
    2. every value is keyed by (group, quantile) and either counted as
       "below the band" or kept with its exact value if it falls in the
       band, then collapsed to (value, multiplicity) rows, so heavy ties
       cost one row;
    3. a running sum over each (group, quantile) band, a few thousand
       rows at most, gives every band value its exact global ranks.

    If a band misses a target rank (the sketch's error bound makes that
    unexpected) the band is widened and the step repeated.
    """
    probs = [float(p) for p in probs]
    base = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    delta = 2.0 / accuracy
    for _ in range(attempts):
        edges = []
        for p in probs:
            edges += [max(0.0, p - delta), min(1.0, p + delta)]
        stats = base.groupBy("g").agg(F.count(F.lit(1)).alias("n"),
                                      F.percentile_approx("v", edges, accuracy).alias("edges"))
        per_target = stats.select(
            "g", "n",
            F.posexplode(F.array(*[F.struct(F.col("edges")[2 * i].alias("lo"), F.col("edges")[2 * i + 1].alias("hi"),
                                             F.lit(p).alias("p")) for i, p in enumerate(probs)])).alias("pi", "t"))
        per_target = per_target.select("g", "n", "pi", "t.lo", "t.hi", "t.p")
        keyed = (base.join(per_target.select("g", "pi", "lo", "hi"), "g")
                 .filter(F.col("v") <= F.col("hi"))
                 .select("g", "pi", F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("bv")))
        band = keyed.groupBy("g", "pi", "bv").agg(F.count(F.lit(1)).alias("m"))
        run = Window.partitionBy("g", "pi").orderBy(F.asc_nulls_first("bv")).rowsBetween(Window.unboundedPreceding, 0)
        ranked = band.withColumn("end", F.sum("m").over(run)).withColumn("start", F.col("end") - F.col("m"))
        pos = F.col("p") * (F.col("n") - 1)
        k0 = F.floor(pos)
        k1 = F.least(k0 + 1, F.col("n") - 1)
        located = ranked.join(per_target.select("g", "pi", "n", "p"), ["g", "pi"])
        hit0 = (F.col("start") <= k0) & (k0 < F.col("end"))
        hit1 = (F.col("start") <= k1) & (k1 < F.col("end"))
        picked = (located.groupBy("g", "pi")
                  .agg(F.max(F.when(hit0, F.col("bv"))).alias("v0"), F.max(F.when(hit1, F.col("bv"))).alias("v1"),
                       F.max(F.when(hit0 & F.col("bv").isNull(), F.lit(1))).alias("miss0"),
                       F.max(F.when(hit1 & F.col("bv").isNull(), F.lit(1))).alias("miss1"),
                       F.first(pos - k0).alias("frac"))
                  .persist())
        misses = picked.filter(F.col("miss0").isNotNull() | F.col("miss1").isNotNull()
                               | F.col("v0").isNull() | F.col("v1").isNull()).limit(1).count()
        if misses == 0:
            q = F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))
            result = (picked.groupBy("g")
                      .agg(F.sort_array(F.collect_list(F.struct("pi", q.alias("q")))).alias("qs"))
                      .select(F.col("g").alias(group), F.transform("qs", lambda e: e["q"]).alias("q")))
            return result
        picked.unpersist()
        delta *= 8
    raise RuntimeError("quantile band did not cover the target ranks")


def _present(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.count(F.when(c.isNotNull() & ~F.isnan(c), F.lit(1)))
    return F.count(c)


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and count of present (non-null, non-NaN) values per column."""
    fields = df.schema.fields
    counts = df.agg(*[_present(f).cast("bigint").alias(f"c{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"c{i}").alias("present"))
               for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*entries)))


def _bin_index(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based bin of ``value`` in equal-width bins starting at ``lo``.

    The first guess from the division is corrected against the exact
    edges ``lo + (i-1)*w`` and ``lo + i*w`` so values on an edge land in the
    bin that the half-open definition gives; the last bin is closed.
    """
    guess = F.least(F.greatest(F.floor((value - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = lo + (guess - 1).cast("double") * width
    upper = lo + guess.cast("double") * width
    return (F.when(value < lower, guess - 1)
            .when((value >= upper) & (guess < bins), guess + 1)
            .otherwise(guess))


def equal_width_histograms(df: DataFrame, columns: list[str], bins: int, bounds_from: DataFrame | None = None) -> DataFrame:
    """``bins`` equal-width counts per column over its non-null values.

    lo and hi are the column's minimum and maximum, widened by 0.5 on both
    sides when equal.  Every bin appears, empty ones with count 0.  All
    columns are binned in one pass: each row emits one (feature, bin)
    pair per column and a single grouped count follows.  The bounds (two
    numbers per column) come from one aggregate read back to the driver,
    over ``bounds_from`` if another table has the same extremes for less work.
    """
    spark = df.sparkSession
    stats = (df if bounds_from is None else bounds_from).agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                   *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    bounds = {}
    for i, name in enumerate(columns):
        raw_lo, raw_hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if raw_lo is None:
            bounds[name] = (F.lit(None).cast("double"), F.lit(None).cast("double"))
            continue
        lo, hi = (raw_lo - 0.5, raw_hi + 0.5) if raw_lo == raw_hi else (raw_lo, raw_hi)
        bounds[name] = (F.lit(float(lo)), F.lit((float(hi) - float(lo)) / float(bins)))
    pairs = [F.struct(F.lit(name).alias("Feature"),
                      F.when(F.col(name).isNotNull(),
                             _bin_index(F.col(name).cast("double"), lo, width, bins)).alias("Bin"))
             for name, (lo, width) in bounds.items()]
    counts = (df.select(F.inline(F.array(*pairs)))
              .filter(F.col("Bin").isNotNull())
              .groupBy("Feature", "Bin").agg(F.count(F.lit(1)).alias("Count")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("Bin"),
                                           F.explode(F.array(*[F.lit(c) for c in columns])).alias("Feature"))
    lower = None
    upper = None
    for name, (lo, width) in bounds.items():
        this = F.col("Feature") == F.lit(name)
        lo_edge = lo + (F.col("Bin") - 1).cast("double") * width
        hi_edge = lo + F.col("Bin").cast("double") * width
        lower = F.when(this, lo_edge) if lower is None else lower.when(this, lo_edge)
        upper = F.when(this, hi_edge) if upper is None else upper.when(this, hi_edge)
    return (grid.join(counts, ["Feature", "Bin"], "left")
            .select("Feature", "Bin", lower.alias("Lower"), upper.alias("Upper"),
                    F.coalesce(F.col("Count"), F.lit(0)).cast("bigint").alias("Count")))


def describe(df: DataFrame, columns: list[str], approximate: bool = False,
             accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, nulls skipped.

    The columns are unpivoted to (Feature, value) so one grouped aggregate
    gives every column's moments.  Exact quartiles interpolate linearly
    at position p*(count-1) and come from ``exact_quantiles``, which never
    gathers a column in one task.  With ``approximate`` the quartiles are
    Greenwald-Khanna sketch values (each an observed value within
    count/accuracy ranks of the target) and need no second pass.  Every
    column has a row, also when there are no values.
    """
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("Feature"), F.col(c).cast("double").alias("x"))
                                        for c in columns])))
    moments = long.groupBy("Feature").agg(
        F.count("x").cast("bigint").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        *([F.percentile_approx("x", QUARTILES, accuracy).alias("q")] if approximate else []))
    if not approximate:
        moments = moments.join(exact_quantiles(long, "Feature", "x", QUARTILES, accuracy), "Feature", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("Feature"))
    names = df.sparkSession.createDataFrame([(name,) for name in columns], "Feature string")
    return (names.join(moments, "Feature", "left")
            .select("Feature", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
                           F.col("q")[0].cast("double").alias("p25"), F.col("q")[1].cast("double").alias("p50"),
                           F.col("q")[2].cast("double").alias("p75"), "max")
            .orderBy(order))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Null when either side is constant over those rows (tested exactly as
    min == max, since a constant column's deviation can come out as a
    rounding residue) or fewer than two rows remain.  The diagonal
    is exactly 1 when defined and values are clipped to [-1, 1].
    """
    aggs = []
    pairs = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if j < i:
                continue
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv = F.when(both, F.col(x).cast("double"))
            yv = F.when(both, F.col(y).cast("double"))
            name = f"r_{i}_{j}"
            varies = (F.min(xv) < F.max(xv)) & (F.min(yv) < F.max(yv))
            if i == j:
                aggs.append(F.when(varies, F.lit(1.0)).alias(name))
            else:
                raw = F.try_divide(F.covar_samp(xv, yv), F.stddev_samp(xv) * F.stddev_samp(yv))
                aggs.append(F.when(varies, F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0))).alias(name))
            pairs.append((x, y, name))
            if i != j:
                pairs.append((y, x, name))
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(x).alias("X"), F.lit(y).alias("Y"), F.col(name).alias("Correlation"))
               for x, y, name in pairs]
    return stats.select(F.inline(F.array(*entries)))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of ``value`` per ``group``.

    Nulls are skipped; a group with no value gets no row.  Quartiles are
    exact without gathering a group in one task (``exact_quantiles``);
    the quartile table has one row per group, and adaptive execution
    broadcasts it when it measures it small (few groups), otherwise the
    join shuffles by group.
    """
    present = df.filter(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    counts = present.groupBy("g").agg(F.count(F.lit(1)).cast("bigint").alias("N"))
    quartiles = (counts.join(exact_quantiles(present, "g", "v", QUARTILES), "g")
                 .select("g", "N",
                         F.col("q")[0].alias("Q1"), F.col("q")[1].alias("Median"), F.col("q")[2].alias("Q3")))
    fences = quartiles.select("g", (F.col("Q1") - 1.5 * (F.col("Q3") - F.col("Q1"))).alias("low_fence"),
                              (F.col("Q3") + 1.5 * (F.col("Q3") - F.col("Q1"))).alias("high_fence"))
    whiskers = (present.join(fences, "g")
                .groupBy("g")
                .agg(F.min(F.when(F.col("v") >= F.col("low_fence"), F.col("v"))).alias("WhiskerLow"),
                     F.max(F.when(F.col("v") <= F.col("high_fence"), F.col("v"))).alias("WhiskerHigh"),
                     F.count(F.when((F.col("v") < F.col("low_fence")) | (F.col("v") > F.col("high_fence")),
                                    F.lit(1))).cast("bigint").alias("Outliers")))
    return (quartiles.join(whiskers, "g")
            .select(F.col("g").alias(group), "N", "Q1", "Median", "Q3", "WhiskerLow", "WhiskerHigh", "Outliers"))
