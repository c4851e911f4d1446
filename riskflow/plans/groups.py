"""Groupings of drivers: risk clusters (k-means) and vehicle-sharing groups (connected components)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators.components import connected_components
from riskflow.plans.analytical import analytical_frame
from riskflow.schemas import LABEL_COLUMN
from riskflow.session import checkpoint_dir
from riskflow.sources.tables import read_table

CLUSTER_FEATURES = ["incident_rate", "speeding", "fatigue"]


def _nearest(centers: list[list[float]], cols: list[str]) -> tuple[Column, Column]:
    """Index of the nearest center (ties to the lower index) and the squared distance to it."""
    dists = [sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, center)), F.lit(0.0)) for center in centers]
    best, best_d = F.lit(0), dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best, best_d


def driver_risk_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Four driver risk clusters over standardized incident rate, speeding score and fatigue.

    Spark ML k-means gives the starting centers; exact Lloyd rounds (mean of
    members, then nearest center with ties to the lower id) run until no driver
    changes cluster, so the result is a true fixed point. Each round is one
    distributed pass; only the k centers reach the driver. Cluster ids rise
    with the mean incident rate of their members.
    """
    checkpoint_dir(spark)
    per = (
        analytical_frame(spark, data_dir)
        .where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.avg(F.col(LABEL_COLUMN).cast("double")).alias("incident_rate"),
            F.avg(F.col("risk_speed").cast("double")).alias("speeding"),
            F.coalesce(F.avg("risk_fatigue"), F.lit(0.0)).alias("fatigue"),
        )
    )
    stats = per.agg(*[x for c in CLUSTER_FEATURES for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    zcols = [f"z_{c}" for c in CLUSTER_FEATURES]
    z = per.select(
        "driver_id",
        "incident_rate",
        *[
            (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"]) if stats[f"s_{c}"] else F.lit(0.0)
            for c in CLUSTER_FEATURES
        ],
    ).toDF("driver_id", "raw_rate", *zcols).checkpoint()
    distinct_points = z.select(*zcols).distinct().count()
    kk = max(1, min(k, distinct_points))
    model = KMeans(k=kk, seed=seed, featuresCol="v", maxIter=50).fit(VectorAssembler(inputCols=zcols, outputCol="v").transform(z))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    before = None
    while True:
        cluster, _d = _nearest(centers, zcols)
        current = z.withColumn("cluster", cluster)
        if before is not None and not current.where(F.col("cluster") != before).limit(1).count():
            break
        means = current.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zcols]).collect()
        new_centers = [list(c) for c in centers]
        for row in means:
            new_centers[row["cluster"]] = [float(row[c]) for c in zcols]
        if len(means) < kk:
            # an emptied cluster restarts at the point farthest from its own center
            cluster2, d2 = _nearest(new_centers, zcols)
            far = z.withColumn("d", d2).orderBy(F.desc("d"), "driver_id").first()
            empty = [i for i in range(kk) if i not in {r["cluster"] for r in means}]
            new_centers[empty[0]] = [float(far[c]) for c in zcols]
        centers, before = new_centers, cluster
    cluster, d2 = _nearest(centers, zcols)
    final = z.withColumn("cluster", cluster).withColumn("distance", F.sqrt(d2))
    order = final.groupBy("cluster").agg(F.avg("raw_rate").alias("r")).orderBy("r", "cluster").collect()
    relabel = F.create_map(*[x for i, row in enumerate(order) for x in (F.lit(row["cluster"]), F.lit(i))])
    return final.select("driver_id", F.element_at(relabel, F.col("cluster")).cast("int").alias("cluster"), "distance")


def sharing_components(edges: DataFrame) -> DataFrame:
    """Each driver of the driver–vehicle graph with its group, named by the smallest driver_id in it.

    Every driver of a vehicle is linked to the vehicle's smallest driver, which joins the same
    drivers as the vehicle itself does.
    """
    first = edges.groupBy("vehicle_id").agg(F.min("driver_id").alias("first"))
    return connected_components(edges.join(first, "vehicle_id").select("driver_id", "first")).toDF("driver_id", "label")


def vehicle_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of drivers linked through vehicles they both drove: driver, group id and group sizes."""
    trips = read_table(spark, data_dir, "trips").where(F.col("driver_id").isNotNull())
    edges = trips.where(F.col("vehicle_id").isNotNull()).select("driver_id", "vehicle_id").distinct()
    labels = sharing_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_drivers"))
    vehicles = edges.join(labels, "driver_id").groupBy("label").agg(F.count_distinct("vehicle_id").alias("group_vehicles"))
    return (
        labels.join(sizes, "label")
        .join(vehicles, "label", "left")
        .select(
            "driver_id",
            F.col("label").alias("group_id"),
            "group_drivers",
            F.coalesce("group_vehicles", F.lit(0)).cast("bigint").alias("group_vehicles"),
        )
    )
