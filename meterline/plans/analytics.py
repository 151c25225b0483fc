"""Analytics over the trip fact: the trip-flow graph, learned predictions,
demand clusters and a demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import week_start
from meterline.operators.graph import connected_components, stationary_rank, weighted_edges
from meterline.operators.learning import fit_predict, kmeans_clusters

SPLIT_AT = "2026-01-01 00:00:00"
MAX_MILES = 100.0
MAX_MINUTES = 300
HOURS_PER_WEEK = 168


def zone_flow_rank(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    """Stationary rank of each location in the pickup-to-drop-off trip graph."""
    edges = weighted_edges(fact, "pickup_location_id", "dropoff_location_id")
    return stationary_rank(edges, damping=damping).select(
        F.col("node").cast("int").alias("location_id"), "rank")


def zone_components(fact: DataFrame) -> DataFrame:
    """Groups of locations linked by a trip either way, named by their smallest id."""
    edges = weighted_edges(fact, "pickup_location_id", "dropoff_location_id")
    return connected_components(edges).select(
        F.col("node").cast("int").alias("location_id"),
        F.col("component").cast("int").alias("component_id"))


def _time_features(df: DataFrame) -> DataFrame:
    ts = F.col("pickup_datetime")
    return (df.withColumn("pickup_hour", F.hour(ts).cast("double"))
              .withColumn("pickup_weekday", F.weekday(ts).cast("double"))
              .withColumn("pickup_month_of_year", F.month(ts).cast("double")))


def total_amount_model(fact: DataFrame, split_at: str = SPLIT_AT) -> DataFrame:
    """Predicted total charge of every trip from ``split_at`` on.

    Trained on earlier trips with a total in (0, 500] and a distance up to
    100 miles, from distance, duration, rate code, feed, passengers, zones
    and pickup time; no charge column is a feature.
    """
    usable = fact.filter((F.col("total_amount") > 0) & (F.col("total_amount") <= 500)
                         & (F.col("trip_distance") <= 100))
    prepared = _time_features(usable).select(
        "trip_id", "pickup_datetime", "total_amount", "taxi_type",
        F.col("trip_distance").cast("double").alias("distance"),
        F.least(F.greatest(F.col("trip_duration_minutes"), F.lit(0)), F.lit(MAX_MINUTES))
         .cast("double").alias("duration"),
        F.coalesce(F.col("rate_code_id"), F.lit(-1)).cast("string").alias("rate_code"),
        F.coalesce(F.col("passenger_count"), F.lit(-1)).cast("double").alias("passengers"),
        F.col("pickup_location_id").cast("double").alias("pickup_zone_id"),
        F.col("dropoff_location_id").cast("double").alias("dropoff_zone_id"),
        "pickup_hour", "pickup_weekday")
    cut = F.lit(split_at).cast("timestamp_ntz")
    return fit_predict(prepared.filter(F.col("pickup_datetime") < cut),
                       prepared.filter(F.col("pickup_datetime") >= cut),
                       label="total_amount",
                       numeric=["distance", "duration", "passengers", "pickup_zone_id",
                                "dropoff_zone_id", "pickup_hour", "pickup_weekday"],
                       categorical=["rate_code", "taxi_type"],
                       id_col="trip_id", prediction="predicted_total", model="linear")


def trip_duration_model(fact: DataFrame, split_at: str = SPLIT_AT) -> DataFrame:
    """Predicted duration in minutes of every trip from ``split_at`` on.

    Trained on earlier trips lasting 1 to 180 minutes. Features are the
    distance (capped at 100 miles, with its square and logarithm, since a
    few recorded distances are absurd), the pickup hour and the feed; the
    drop-off time is never used. A Huber loss keeps the long tail of slow
    trips from pulling the fit.
    """
    usable = fact.filter(F.col("trip_duration_minutes").between(1, 180))
    distance = F.least(F.col("trip_distance").cast("double"), F.lit(MAX_MILES))
    prepared = _time_features(usable).select(
        "trip_id", "pickup_datetime",
        F.col("trip_duration_minutes").cast("double").alias("minutes"),
        distance.alias("distance"), (distance * distance).alias("distance_sq"),
        F.log1p(F.greatest(distance, F.lit(0.0))).alias("log_distance"),
        (F.col("taxi_type") == "green").cast("double").alias("is_green"),
        "pickup_hour")
    cut = F.lit(split_at).cast("timestamp_ntz")
    return fit_predict(prepared.filter(F.col("pickup_datetime") < cut),
                       prepared.filter(F.col("pickup_datetime") >= cut),
                       label="minutes",
                       numeric=["distance", "distance_sq", "log_distance", "pickup_hour",
                                "is_green"],
                       categorical=[], id_col="trip_id", prediction="predicted_minutes",
                       model="huber")


def _hour_of_week(ts) -> F.Column:
    return (F.weekday(ts) * 24 + F.hour(ts)).cast("int")


def demand_profiles(fact: DataFrame) -> DataFrame:
    """Per pickup location: trips and the share of its trips in each hour of the week.

    One aggregation by location and hour of week, then a pivot with the 168
    hours listed up front, so the pivot needs no extra pass to find them.
    """
    counts = (fact.filter(F.col("pickup_location_id").isNotNull())
                  .groupBy("pickup_location_id", _hour_of_week("pickup_datetime").alias("how"))
                  .agg(F.count(F.lit(1)).alias("n")))
    wide = counts.groupBy("pickup_location_id").pivot("how", list(range(HOURS_PER_WEEK))) \
                 .agg(F.first("n"))
    filled = wide.select("pickup_location_id",
                         *[F.coalesce(F.col(f"`{h}`"), F.lit(0)).alias(f"n{h}")
                           for h in range(HOURS_PER_WEEK)])
    with_total = filled.withColumn("trips", F.aggregate(
        F.array(*[F.col(f"n{h}") for h in range(HOURS_PER_WEEK)]), F.lit(0).cast("long"),
        lambda acc, x: acc + x))
    return with_total.select("pickup_location_id", "trips",
                             *[(F.col(f"n{h}") / F.col("trips")).alias(f"h{h}")
                               for h in range(HOURS_PER_WEEK)])


def zone_demand_clusters(fact: DataFrame, k: int = 6) -> DataFrame:
    """Cluster pickup locations by the shape of their weekly hourly demand.

    Returns the location, its cluster, its trips and its busiest hour of the
    week (0 = Monday 00:00).
    """
    profiles = demand_profiles(fact)
    feature_cols = [f"h{h}" for h in range(HOURS_PER_WEEK)]
    clusters = kmeans_clusters(profiles, "pickup_location_id", feature_cols, k=k)
    peak = F.array_position(F.array(*[F.col(c) for c in feature_cols]),
                            F.greatest(*[F.col(c) for c in feature_cols])) - 1
    return (profiles.select("pickup_location_id", "trips", peak.cast("int").alias("peak_hour_of_week"))
                    .join(clusters, "pickup_location_id")
                    .select("pickup_location_id", F.col("cluster").alias("cluster_id"), "trips",
                            "peak_hour_of_week"))


def zone_demand_forecast(fact: DataFrame, weeks: int = 4) -> DataFrame:
    """Hourly pickups per location forecast for the week after the latest data.

    The forecast for each hour of the next week is the mean count at that
    hour of the week over the last ``weeks`` complete weeks before the week
    holding the latest pickup (hours without pickups count as zero, so only
    sums are needed). Hours with no pickups in those weeks forecast zero and
    are omitted.
    """
    latest = fact.agg(F.max("pickup_datetime")).first()[0]
    if latest is None:
        return fact.sparkSession.createDataFrame(
            [], "pickup_location_id int, forecast_hour timestamp_ntz, predicted_pickups double")
    current_week = F.lit(latest.date()).cast("date")
    current = week_start(current_week)
    history = (fact.filter(F.col("pickup_location_id").isNotNull())
                   .withColumn("_week", week_start("pickup_datetime"))
                   .filter((F.col("_week") < current)
                           & (F.col("_week") >= F.date_sub(current, 7 * weeks))))
    sums = (history.groupBy("pickup_location_id", _hour_of_week("pickup_datetime").alias("how"))
                   .agg(F.count(F.lit(1)).alias("n")))
    target = F.date_add(current, 7).cast("timestamp_ntz")
    return sums.select(
        "pickup_location_id",
        (target + F.make_dt_interval(hours=F.col("how"))).alias("forecast_hour"),
        (F.col("n") / F.lit(float(weeks))).alias("predicted_pickups"))
