"""Daily load shapes and the models built on them: clustering, segment-group classification
and next-day forecasts.

A meter's load shape is its mean energy in each of the 48 half hours of the day, one
aggregation over its grid readings (map-side combined, so a busy meter costs no more than a
quiet one after the first stage). Models use Spark MLlib, which trains over the distributed
rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions import half_hour_of_day
from meterlab.plans.meters import HALF_HOURS_PER_DAY
from meterlab.sources.storage import checkpointed

SLOTS = list(range(HALF_HOURS_PER_DAY))
SEGMENT_GROUPS = ("Affluent", "Comfortable", "Adversity")


def load_shapes(grid: DataFrame) -> DataFrame:
    """``(lclid, n_readings, mean_kwh, profile)``: ``profile`` holds the mean energy of each
    half hour of the day (null where the meter never reported that half hour)."""
    per_slot = grid.groupBy("lclid", half_hour_of_day("ts").alias("slot")).agg(
        F.avg("kwh").alias("m"), F.count(F.lit(1)).alias("n"), F.sum("kwh").alias("s")
    )
    # At most 48 entries per meter, so collecting a meter's slots into one map is bounded.
    per_meter = per_slot.groupBy("lclid").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "m"))).alias("slots"),
        F.sum("n").alias("n_readings"),
        (F.sum("s") / F.sum("n")).alias("mean_kwh"),
    )
    profile = F.transform(F.sequence(F.lit(0), F.lit(HALF_HOURS_PER_DAY - 1)), lambda i: F.element_at("slots", i))
    return per_meter.select("lclid", "n_readings", "mean_kwh", profile.alias("profile"))


def complete_shapes(shapes: DataFrame) -> DataFrame:
    """Shapes with all 48 half hours present and a non-zero profile."""
    full = F.forall("profile", lambda v: v.isNotNull())
    nonzero = F.exists("profile", lambda v: v != 0)
    return shapes.where(full & nonzero)


def meter_load_clusters(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Cluster meters by daily load shape with k-means.

    ``profiles`` comes from ``robust_profiles``. A meter's shape is the log of each half
    hour's median relative to its overall median, so the level of use and rare spikes do
    not decide the grouping. A lone meter is cluster 0. MLlib iterates until the centres move less
    than ``tol`` (or ``max_iter`` rounds). Returns ``(lclid, cluster, n_readings, distance)``;
    ``distance`` is the Euclidean distance of the meter's shape to its cluster centre.
    """
    log_rel = F.transform("rel", lambda v: F.log(F.greatest(v, F.lit(0.0)) + 0.05))
    # Shapes are saved once: every round of k-means and the assignment read them.
    data = checkpointed(profiles.select("lclid", "n_readings", log_rel.alias("shape"))).withColumn("features", array_to_vector("shape"))
    if data.limit(2).count() < 2:
        return data.select("lclid", F.lit(0).alias("cluster"), "n_readings", F.lit(0.0).alias("distance"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol).fit(data)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    assigned = model.transform(data).withColumn("cluster", F.col("prediction").cast("int"))
    with_centre = assigned.withColumn("__centre", F.element_at(centres, F.col("cluster") + 1))
    squares = F.zip_with("shape", "__centre", lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))
    return with_centre.select("lclid", "cluster", "n_readings", dist.alias("distance"))


def robust_profiles(grid: DataFrame) -> DataFrame:
    """Per meter: ``n_readings``, ``median`` and ``p90`` of its readings, and ``rel``, the
    median of each half hour of the day divided by the overall median (1 where the meter never
    reported that half hour). Medians come from mergeable approximate-percentile sketches, so
    a busy meter is combined map-side like any other. One pass over ``grid`` gives both the
    half hours and the whole meter."""
    rows = grid.select("lclid", half_hour_of_day("ts").alias("slot"), "kwh")
    levels = rows.groupingSets([["lclid", "slot"], ["lclid"]], "lclid", "slot").agg(
        F.percentile_approx("kwh", [0.5, 0.9], 1000).alias("q"), F.count(F.lit(1)).alias("n"), F.grouping("slot").alias("whole")
    )
    whole = F.col("whole") == 1
    # At most 48 entries per meter, so collecting a meter's slots into one map is bounded.
    slots = F.collect_list(F.when(~whole, F.struct("slot", F.col("q")[0].alias("m"))))
    joined = levels.groupBy("lclid").agg(
        F.map_from_entries(slots).alias("slots"), F.first(F.when(whole, F.col("q")), ignorenulls=True).alias("q"), F.max(F.when(whole, F.col("n"))).alias("n_readings")
    ).withColumns(
        {"median": F.greatest(F.col("q")[0], F.lit(1e-3)), "p90": F.greatest(F.col("q")[1], F.lit(1e-3))}
    )
    rel = F.transform(
        F.sequence(F.lit(0), F.lit(HALF_HOURS_PER_DAY - 1)),
        lambda i: F.coalesce(F.element_at("slots", i) / F.col("median"), F.lit(1.0)),
    )
    return joined.select("lclid", "n_readings", "median", "p90", rel.alias("rel"))


def robust_features(grid: DataFrame) -> DataFrame:
    """Per meter classifier features that rare spikes cannot dominate: the log of the median
    and 90th-percentile reading, then the relative half-hour medians of ``robust_profiles``."""
    prof = robust_profiles(grid)
    feats = F.concat(F.array(F.log(F.col("median")), F.log(F.col("p90"))), F.col("rel"))
    return prof.select("lclid", "n_readings", array_to_vector(feats).alias("features"))


def is_test_meter(lclid: F.Column, share: int = 5) -> F.Column:
    """About one meter in ``share`` is held out, chosen by a hash of its id, never by its label."""
    return F.pmod(F.xxhash64(lclid, F.lit(20140601)), F.lit(share)) == 0


def segment_group_classifier(features: DataFrame, households: DataFrame) -> DataFrame:
    """Predict the segment group of every metered household from its load-shape features.

    A random forest learns from the labelled households that are not test meters. Returns
    ``(lclid, is_test, predicted_group)``; households without one of the three labels are
    predicted too and are never test meters. With no labelled household to learn from, every
    prediction is the first group.
    """
    rows = features.join(households.select("lclid", "acorn_grouped"), "lclid")
    labelled = F.coalesce(F.col("acorn_grouped").isin(list(SEGMENT_GROUPS)), F.lit(False))
    # Features are saved once: indexing, training and prediction all read them.
    data = checkpointed(rows.withColumns({"labelled": labelled, "is_test": labelled & is_test_meter(F.col("lclid"))}))
    train = data.where(F.col("labelled") & ~F.col("is_test"))
    groups = sorted(r[0] for r in train.select("acorn_grouped").distinct().collect())
    if len(groups) < 2:
        return data.select("lclid", "is_test", F.lit((groups or SEGMENT_GROUPS)[0]).alias("predicted_group"))
    names = F.array(*[F.lit(g) for g in groups])
    train = train.withColumn("label", (F.array_position(names, F.col("acorn_grouped")) - 1).cast("double"))
    model = RandomForestClassifier(numTrees=200, maxDepth=5, seed=1).fit(train)
    predicted = F.element_at(names, F.col("prediction").cast("int") + 1)
    return model.transform(data).select("lclid", "is_test", predicted.alias("predicted_group"))


def next_day_forecast(daily: DataFrame, start: str = "2014-06-01", end: str = "2014-06-30", weeks: int = 4, weight: float = 0.2) -> DataFrame:
    """Forecast a meter's energy for each of its days in ``[start, end]`` from its days before.

    The energy of a day is its mean half hour times 48, so days with missing half hours count in
    full. ``naive_kwh`` repeats the day a week earlier or, without one, the latest earlier day. The
    forecast blends it (``weight``) with the median of the last ``weeks`` weeks, which a rare spike
    doesn't move. A meter's first day has no forecast. Windows run over daily rows, at most one
    per day of the span for any meter.
    """
    energy = (F.col("mean_kwh") * HALF_HOURS_PER_DAY).alias("kwh")
    by_day = Window.partitionBy("lclid").orderBy(F.datediff("day", F.lit("1970-01-01").cast("date")))
    latest = F.last("kwh").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    with_history = daily.select("lclid", "day", energy).select(
        "lclid",
        "day",
        "kwh",
        F.coalesce(F.max("kwh").over(by_day.rangeBetween(-7, -7)), latest).alias("naive_kwh"),
        F.sort_array(F.collect_list("kwh").over(by_day.rangeBetween(-7 * weeks, -1))).alias("recent"),
    )
    rows = with_history.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")) & F.col("naive_kwh").isNotNull())
    n = F.size("recent")
    middle = (F.get("recent", F.floor((n - 1) / 2).cast("int")) + F.get("recent", F.floor(n / 2).cast("int"))) / 2
    forecast = F.lit(weight) * F.col("naive_kwh") + F.lit(1.0 - weight) * F.coalesce(middle, "naive_kwh")
    return rows.select("lclid", "day", forecast.alias("forecast_kwh"), F.col("kwh").alias("actual_kwh"), "naive_kwh")
