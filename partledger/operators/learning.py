"""Models learned from order history, trained and scored as distributed Spark jobs.

Labelled orders are those with a measured cycle time (ordering to receipt) and a
single attribute tuple. Features use only what is known when an order is placed:
the feed, manufacturer, part number, cleaned component, the systems the feeds
file it under, and the calendar position of the order time. Training takes the
orders placed before a split date; evaluation the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.operators.analytics import single_tuple_orders
from partledger.operators.fold import ORDER_KEYS
from partledger.sources.staging import materialize

SPLIT_AT = "2025-07-01 00:00:00"
LATE_AFTER_DAYS = 14.0


def labelled_orders(events: DataFrame, cycle_times: DataFrame, attributes: DataFrame) -> DataFrame:
    """Orders with a cycle time and one attribute tuple, with what is known when they are placed.

    The systems an order is filed under are read only from its rows up to its
    ordering time, never from later rows.
    """
    orders = cycle_times.join(single_tuple_orders(attributes), ORDER_KEYS)
    # The earliest time per order and system decides; only those rows are joined.
    first_seen = (events.where(F.col("system_name").isNotNull())
                  .groupBy(*ORDER_KEYS, "system_name").agg(F.min("status_date").alias("first_seen")))
    known_then = (first_seen.join(orders.select(*ORDER_KEYS, "ordered_at"), ORDER_KEYS)
                  .where(F.col("first_seen") <= F.col("ordered_at")))
    systems = known_then.groupBy(*ORDER_KEYS).agg(
        F.array_join(F.sort_array(F.collect_list("system_name")), "|").alias("system"))
    orders = orders.join(systems, ORDER_KEYS, "left")
    return orders.select(
        *ORDER_KEYS, "ordered_at", "cycle_days",
        F.col("comp_priority").cast("string").alias("feed"),
        F.coalesce(F.col("manufacturer_id").cast("string"), F.lit("none")).alias("manufacturer"),
        F.coalesce(F.col("component_name"), F.lit("none")).alias("component"),
        F.coalesce(F.col("system"), F.lit("none")).alias("system"),
    )


# Group levels of the estimators, from coarse to specific.
GROUP_LEVELS = [["feed"], ["feed", "system"], ["feed", "manufacturer"], ["feed", "system", "manufacturer"]]
# A group's own value weighs as much as the coarser estimate when it holds this many orders.
PRIOR_ORDERS = 20


def split(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(SPLIT_AT).cast("timestamp_ntz")
    return labelled.where(F.col("ordered_at") < cut), labelled.where(F.col("ordered_at") >= cut)


def group_estimates(train: DataFrame, test: DataFrame, statistic, levels: list[list[str]] = GROUP_LEVELS,
                    prior_orders: int = PRIOR_ORDERS) -> DataFrame:
    """Estimate a statistic for each test row from training orders like it.

    ``statistic`` gives the aggregate column. Starting from the overall value, each
    level blends the estimate so far with the row's own group, by the group's number
    of orders: large groups speak for themselves, small ones lean on coarser groups.
    Each level is one aggregation joined to the test rows on its keys.
    """
    scored = test
    estimate = train.select(statistic().alias("v")).scalar()
    for i, keys in enumerate(levels):
        table = train.groupBy(*keys).agg(statistic().alias(f"_v{i}"), F.count(F.lit(1)).alias(f"_n{i}"))
        scored = scored.join(table, keys, "left")
        n = F.coalesce(F.col(f"_n{i}"), F.lit(0))
        estimate = (F.coalesce(F.col(f"_v{i}"), F.lit(0.0)) * n + estimate * prior_orders) / (n + prior_orders)
    helper = [c for i in range(len(levels)) for c in (f"_v{i}", f"_n{i}")]
    return scored.withColumn("estimate", estimate.cast("double")).drop(*helper)


def delivery_time_predictions(labelled: DataFrame) -> DataFrame:
    """Predicted days from ordering to receipt for the test orders.

    The model blends the median cycle times of ever more specific groups of similar
    training orders: the median minimizes absolute error within a group.
    """
    train, test = split(labelled)
    scored = group_estimates(train, test, lambda: F.percentile_approx("cycle_days", 0.5, 10_000))
    return scored.select(*ORDER_KEYS, F.col("cycle_days").alias("actual_days"),
                         F.col("estimate").alias("predicted_days"))


def late_delivery_scores(labelled: DataFrame) -> DataFrame:
    """Probability that a test order takes more than fourteen days to be received.

    The score blends the shares of late orders in groups of similar training orders.
    """
    data = labelled.withColumn("late", F.col("cycle_days") > LATE_AFTER_DAYS)
    train, test = split(data)
    scored = group_estimates(train, test, lambda: F.avg(F.col("late").cast("double")))
    return scored.select(*ORDER_KEYS, "late", F.col("estimate").alias("score"))


# -- corrupt requester entries -------------------------------------------------------------

def corrupt_requester_scores(events: DataFrame, name_format: str) -> DataFrame:
    """Score each raw requester text for being corrupt rather than a name.

    Weak labels come from the feeds themselves: an entry is a corrupt example
    when it occurs only on RECEIVED rows and its cleaned form breaks the name
    format, and a real example when it occurs on ordering rows and its cleaned
    form is well formed. Runs of one to three characters count as evidence by how
    much more often they occur in corrupt examples than in real ones; an entry's
    score sums up its runs, so entries the rules cannot decide (new spellings,
    corrupt text on other rows) are judged by their characters.
    """
    texts = events.where(F.col("raw_ordered_by").isNotNull()).groupBy(
        F.col("raw_ordered_by").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("status") == "RECEIVED", F.lit(False))).alias("received_rows"),
        F.min("ordered_by").alias("clean_name"))
    well_formed = F.coalesce(F.col("clean_name").rlike(name_format), F.lit(False))
    label = (F.when((F.col("rows") == F.col("received_rows")) & ~well_formed, F.lit(1.0))
             .when((F.col("rows") > F.col("received_rows")) & well_formed, F.lit(0.0)))
    # The marks at both ends make first and last characters evidence of their own.
    marked = F.concat(F.lit("\u0002"), F.col("raw_name"), F.lit("\u0003"))
    runs = [F.transform(F.sequence(F.lit(1), F.char_length(marked) - n + 1), lambda i, n=n: F.substr(marked, i, F.lit(n)))
            for n in (1, 2, 3)]
    data = materialize(texts.withColumn("label", label)
                       .withColumn("runs", F.array_distinct(F.flatten(F.array(*runs)))), "requester-texts")
    corrupt, real = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    base = data.select((corrupt + 1) / (corrupt + real + 2)).scalar()
    spread = data.select("raw_name", "label", F.explode("runs").alias("run"))
    # Counts start from the overall share of corrupt texts, so a run that was never seen says nothing.
    evidence = spread.groupBy("run").agg(F.log((corrupt + base) / (real + 1 - base)).alias("odds"))
    prior = F.log(base / (1 - base))
    summed = spread.join(evidence, "run").groupBy("raw_name").agg(F.sum(F.col("odds") - prior).alias("evidence"))
    score = 1 / (1 + F.exp(-(F.col("evidence") + prior)))
    return data.join(summed, "raw_name").select("raw_name", "clean_name", "rows", "received_rows", score.alias("score"),
                                                (score >= 0.5).alias("flagged"))


# -- monthly volume forecast -------------------------------------------------------------------

def monthly_volume_forecast(per_month: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast monthly order counts per feed for ``horizon`` months after the last observed one.

    A linear model per feed on a time trend plus month-of-year effects, fit on the
    observed monthly counts (one row per feed and month).
    """
    base = per_month.withColumn("t", F.months_between("month", F.lit("2000-01-01").cast("date")).cast("double"))
    base = base.withColumn("moy", F.month("month").cast("double")).withColumn(
        "label", F.col("orders").cast("double")).withColumn("feed", F.col("comp_priority").cast("double"))
    last = base.groupBy("comp_priority").agg(F.max("month").alias("last"))
    future = last.select("comp_priority", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")).join(
        last, "comp_priority").select(
        "comp_priority", F.add_months("last", F.col("k")).alias("month"))
    future = future.withColumn("t", F.months_between("month", F.lit("2000-01-01").cast("date")).cast("double")).withColumn(
        "moy", F.month("month").cast("double")).withColumn("feed", F.col("comp_priority").cast("double"))
    encoder = OneHotEncoder(inputCols=["moy"], outputCols=["moy_vec"], handleInvalid="keep", dropLast=True)
    pairs = VectorAssembler(inputCols=["t", "moy_vec", "feed", "feed_t"], outputCol="features")
    stages = [encoder, pairs, LinearRegression(featuresCol="features", labelCol="label", regParam=0.1)]
    train = base.withColumn("feed_t", F.col("feed") * F.col("t"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(future.withColumn("feed_t", F.col("feed") * F.col("t")))
    return scored.select("comp_priority", "month",
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_orders"))
