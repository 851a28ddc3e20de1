"""Distribution summaries: the data behind the analysis charts, as tables.

Scatter plots become binned or exact point counts, so the output size is
bounded by the number of bins or distinct points, not by the number of persons.
Statistics that must not depend on partitioning (ranges, correlations) are
built from exact integer / decimal sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.functions.bins import equal_width_bin, histogram_bin
from orderlens.operators.rfm import PERSON_TOTALS_CTE_SQL


def one_row_stats(df: DataFrame, **aggs: Column):
    """A one-row aggregate fetched as literal columns.

    The row is a bounded summary (a handful of numbers), so fetching it costs
    one small job, and the plans that use it carry plain literals rather than
    a subquery referenced from many expressions.
    """
    row = df.agg(*[c.alias(k) for k, c in aggs.items()]).first()
    return {k: F.lit(row[k]) if row[k] is not None else F.lit(None) for k in aggs}, row


def recency_histogram(features: DataFrame, bins: int = 50) -> DataFrame:
    """bin, lower, upper, count for equal-width bins of recency_days, empty bins included."""
    vals = features.select("recency_days").where(F.col("recency_days").isNotNull())
    s, row = one_row_stats(vals, lo=F.min("recency_days"), hi=F.max("recency_days"))
    spark = features.sparkSession
    if row["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    counts = vals.groupBy(histogram_bin("recency_days", s["lo"], s["hi"], bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    same = row["lo"] == row["hi"]
    lo_d = F.lit(row["lo"] - 0.5 if same else float(row["lo"]))
    hi_d = F.lit(row["hi"] + 0.5 if same else float(row["hi"]))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # counts has at most `bins` rows, so broadcasting it is bounded by the parameter.
    out = grid.join(F.broadcast(counts), "bin", "left")
    width = hi_d - lo_d
    return out.select(
        "bin",
        (lo_d + F.col("bin") * width / F.lit(bins)).alias("lower"),
        (lo_d + (F.col("bin") + 1) * width / F.lit(bins)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def _value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, count, cum, n): distinct values with cumulative counts.

    The window runs over the distinct values of each group, never over its
    rows, so a group's task holds one row per distinct value.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(group).orderBy(value)
    return hist.withColumn(
        "cum", F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("n", F.sum("count").over(Window.partitionBy(group)))


def exact_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Per group, quantiles by linear interpolation at position p (n - 1)."""
    vc = _value_counts(df, group, value)
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        r_lo, r_hi = F.floor(pos), F.ceil(pos)
        v_lo = F.min(F.when(F.col("cum") > r_lo, F.col(value)))
        v_hi = F.min(F.when(F.col("cum") > r_hi, F.col(value)))
        frac = F.first(pos - r_lo)
        aggs.append((v_lo + frac * (v_hi - v_lo)).cast("double").alias(name))
    return vc.groupBy(group).agg(*aggs)


def frequency_box_stats(features: DataFrame) -> DataFrame:
    """Box-plot figures of frequency per risk segment.

    Whiskers are the most extreme observed values within 1.5 IQR of the box,
    never inside it; outliers are the values beyond the whiskers.
    """
    seg, val = "risk_segment", "frequency"
    q = exact_quantiles(features, seg, val, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    hist = features.groupBy(seg, val).agg(F.count(F.lit(1)).alias("count"))
    # q holds one row per risk segment (a closed set of three labels).
    j = hist.join(F.broadcast(q), seg, "inner")
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(val).cast("double")
    wl = F.min(F.when(v >= lo_fence, v))
    wh = F.max(F.when(v <= hi_fence, v))
    whiskers = j.groupBy(seg, "q1", "median", "q3").agg(
        F.least(wl, F.first("q1")).alias("whisker_low"),
        F.greatest(wh, F.first("q3")).alias("whisker_high"),
    )
    # One row per segment again; the outlier count is a second pass over the
    # (segment, value) histogram.
    outside = (v < F.col("whisker_low")) | (v > F.col("whisker_high"))
    return (
        hist.join(F.broadcast(whiskers), seg, "inner")
        .groupBy(seg, "q1", "median", "q3", "whisker_low", "whisker_high")
        .agg(F.sum(F.when(outside, F.col("count")).otherwise(F.lit(0))).cast("long").alias("n_outliers"))
    )


def frequency_monetary_density(features_exact: DataFrame, bins: int = 50) -> DataFrame:
    rows = features_exact.where(F.col("monetary_exact").isNotNull())
    s, _ = one_row_stats(rows, lo=F.min("monetary_exact"), hi=F.max("monetary_exact"))
    b = equal_width_bin("monetary_exact", s["lo"], s["hi"], bins, scale=100)
    return rows.groupBy("frequency", b.alias("monetary_bin")).agg(F.count(F.lit(1)).alias("count"))


def recency_frequency_density(features: DataFrame) -> DataFrame:
    return (
        features.where(F.col("recency_days").isNotNull())
        .groupBy("recency_days", "frequency")
        .agg(F.count(F.lit(1)).alias("count"))
    )


FEATURE_COLUMNS = ("recency_days", "frequency", "monetary_exact")


def feature_correlation(features_exact: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Pearson correlations of every ordered pair of features, 9 rows for three.

    Built from exact decimal sums over pairwise-complete rows, so the result
    does not depend on partitioning; null (never an error) when fewer than two
    rows or a constant column.
    """
    names = {"monetary_exact": "monetary"}
    d = {c: F.col(c).cast("decimal(20,2)") for c in columns}
    aggs, pairs = [], []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            both = d[x].isNotNull() & d[y].isNotNull()
            k = f"{x}__{y}"
            aggs += [
                F.count_if(both).alias(f"n_{k}"),
                F.sum(F.when(both, d[x])).alias(f"sx_{k}"),
                F.sum(F.when(both, d[y])).alias(f"sy_{k}"),
                F.sum(F.when(both, d[x] * d[y])).alias(f"sxy_{k}"),
                F.sum(F.when(both, d[x] * d[x])).alias(f"sxx_{k}"),
                F.sum(F.when(both, d[y] * d[y])).alias(f"syy_{k}"),
            ]
            pairs.append((x, y, k))
    sums = features_exact.agg(*aggs)
    out = []
    for x, y, k in pairs:
        n = F.col(f"n_{k}").cast("decimal(38,0)")
        sx, sy = F.col(f"sx_{k}"), F.col(f"sy_{k}")
        cov = n * F.col(f"sxy_{k}") - sx * sy
        vx = n * F.col(f"sxx_{k}") - sx * sx
        vy = n * F.col(f"syy_{k}") - sy * sy
        ok = (F.col(f"n_{k}") >= 2) & (vx != 0) & (vy != 0)
        r = F.when(ok, F.lit(1.0) if x == y else cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))
        fx, fy = names.get(x, x), names.get(y, y)
        out.append(F.struct(F.lit(fx).alias("feature_x"), F.lit(fy).alias("feature_y"), r.alias("correlation")))
        if x != y:
            out.append(F.struct(F.lit(fy).alias("feature_x"), F.lit(fx).alias("feature_y"), r.alias("correlation")))
    return sums.select(F.inline(F.array(*out)))


# -- reference SQL -----------------------------------------------------------

RECENCY_FREQUENCY_DENSITY_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """SELECT recency_days, frequency, COUNT(*) AS count FROM features
WHERE recency_days IS NOT NULL GROUP BY 1, 2"""
)

RECENCY_HISTOGRAM_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """, v AS (SELECT recency_days AS x FROM features WHERE recency_days IS NOT NULL),
r AS (SELECT MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS n FROM v),
e AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo2,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi2, lo, hi, n FROM r),
b AS (SELECT CAST(LEAST(FLOOR(50 * (x - lo2) / (hi2 - lo2)), 49) AS INTEGER) AS bin
      FROM v, e),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(50) t(i), e WHERE e.n > 0)
SELECT g.bin, lo2 + g.bin * (hi2 - lo2) / 50 AS lower, lo2 + (g.bin + 1) * (hi2 - lo2) / 50 AS upper,
       CAST(COUNT(b.bin) AS BIGINT) AS count
FROM g CROSS JOIN e LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, lo2, hi2"""
)

FREQUENCY_MONETARY_DENSITY_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """, v AS (SELECT frequency, monetary_exact AS m FROM feat WHERE monetary_exact IS NOT NULL),
r AS (SELECT MIN(m) AS lo, MAX(m) AS hi FROM v)
SELECT CAST(frequency AS BIGINT) AS frequency,
       CAST(CASE WHEN hi = lo THEN 0
                 ELSE LEAST(FLOOR(CAST(50 * (m - lo) * 100 AS HUGEINT) / CAST((hi - lo) * 100 AS HUGEINT)), 49)
            END AS INTEGER) AS monetary_bin,
       COUNT(*) AS count
FROM v, r GROUP BY 1, 2"""
)

FREQUENCY_BOX_STATS_SQL = (
    PERSON_TOTALS_CTE_SQL
    + """, q AS (
    SELECT risk_segment,
           quantile_cont(frequency, 0.25) AS q1, quantile_cont(frequency, 0.5) AS median,
           quantile_cont(frequency, 0.75) AS q3
    FROM features GROUP BY risk_segment
), w AS (
    SELECT f.risk_segment, q1, median, q3,
           LEAST(MIN(CASE WHEN f.frequency >= q1 - 1.5 * (q3 - q1) THEN f.frequency END), q1) AS whisker_low,
           GREATEST(MAX(CASE WHEN f.frequency <= q3 + 1.5 * (q3 - q1) THEN f.frequency END), q3) AS whisker_high
    FROM features f JOIN q USING (risk_segment)
    GROUP BY f.risk_segment, q1, median, q3
)
SELECT w.risk_segment, CAST(q1 AS DOUBLE) AS q1, CAST(median AS DOUBLE) AS median, CAST(q3 AS DOUBLE) AS q3,
       CAST(whisker_low AS DOUBLE) AS whisker_low, CAST(whisker_high AS DOUBLE) AS whisker_high,
       CAST(COUNT_IF(f.frequency < whisker_low OR f.frequency > whisker_high) AS BIGINT) AS n_outliers
FROM w JOIN features f USING (risk_segment)
GROUP BY ALL"""
)
