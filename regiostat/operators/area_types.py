"""Small areas grouped into a few types of similar make-up."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.operators.census import CENSUS_TOPICS, SUPPRESSED, TOTAL_CATEGORY
from regiostat.session import ensure_checkpoint_dir

STEPS = 100


def small_area_shares(marts: DataFrame) -> DataFrame:
    """``area``, ``topic``, ``cat01`` and ``share`` of the topic's total, for small areas with a total above 0 in every topic.

    Suppressed rows say nothing and are left out; a category without a value has no row.
    """
    rows = marts.filter((F.col("area_level") == "small_area") & (F.col("cat02") != SUPPRESSED))
    sums = rows.groupBy("area", "topic", "cat01").agg(F.sum("value").alias("value"))
    total = F.col("cat01") == TOTAL_CATEGORY
    totals = sums.filter(total & (F.col("value") > 0)).select("area", "topic", F.col("value").alias("total"))
    whole = totals.groupBy("area").agg(F.count("*").alias("topics")).filter(F.col("topics") == len(CENSUS_TOPICS))
    # An area whose totals are all it has still has a profile, of zeros.
    shares = sums.join(totals, ["area", "topic"]).join(whole.select("area"), "area", "left_semi")
    return shares.select("area", "topic", "cat01", F.when(total, 0.0).otherwise(F.coalesce(F.col("value") / F.col("total"), F.lit(0.0))).alias("share"))


def small_area_types(shares: DataFrame, types: int = 8, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The ``type`` of every area with its ``distance`` from the type's mean profile, and those mean profiles.

    ``shares`` are as :func:`small_area_shares` gives them and are read several
    times.  Types are numbered from 1; there are fewer than ``types`` if fewer
    profiles differ.
    """
    # Categories of the census: some dozens for each topic.
    categories = sorted(tuple(r) for r in shares.select("topic", "cat01").distinct().collect())
    if not categories:
        return (shares.select("area", F.lit(None).cast("int").alias("type"), F.lit(None).cast("double").alias("distance")),
                shares.select(F.lit(None).cast("int").alias("type"), "topic", "cat01", "share"))
    keys = F.array(*[F.struct(F.lit(t).alias("topic"), F.lit(c).alias("cat01")) for t, c in categories])
    places = shares.sparkSession.createDataFrame([(k, t, c) for k, (t, c) in enumerate(categories)], "at int, topic string, cat01 string")
    held = shares.join(F.broadcast(places), ["topic", "cat01"]).groupBy("area").agg(F.collect_list(F.struct("at", F.coalesce("share", F.lit(0.0)).alias("share"))).alias("held"))
    missing = F.array_except(F.sequence(F.lit(0), F.lit(len(categories) - 1)), F.col("held.at"))
    filled = F.sort_array(F.concat("held", F.transform(missing, lambda k: F.struct(k.alias("at"), F.lit(0.0).alias("share")))))
    # Fitting and the steps after it read the profiles several times.
    ensure_checkpoint_dir(shares.sparkSession)
    profiles = held.select("area", filled["share"].alias("profile")).checkpoint()
    points = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=max(types, 2), seed=seed, maxIter=STEPS, tol=1e-9).fit(points)
    grouped = model.transform(points).select("area", "profile", "prediction")
    used = {r.prediction: k for k, r in enumerate(grouped.select("prediction").distinct().orderBy("prediction").collect(), 1)}  # one row a type
    number = F.element_at(F.create_map(*[F.lit(x) for pair in used.items() for x in pair]), F.col("prediction"))
    grouped = grouped.select("area", number.alias("type"), F.posexplode("profile").alias("at", "share"))
    means = grouped.groupBy("type", "at").agg(F.avg("share").alias("mean"))
    # One row a type and category.
    apart = grouped.join(F.broadcast(means), ["type", "at"]).groupBy("area", "type").agg(F.sqrt(F.sum((F.col("share") - F.col("mean")) ** 2)).alias("distance"))
    named = means.select("type", F.get(keys, F.col("at")).alias("own"), F.col("mean").alias("share"))
    return apart, named.select("type", "own.topic", "own.cat01", "share").filter(F.col("cat01") != TOTAL_CATEGORY)
