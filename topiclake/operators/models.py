"""Learned views of the data: load states, log-level prediction, unusual sales.

All training runs on Spark ML (distributed Lloyd iterations for k-means,
distributed gradient aggregation for logistic regression); scoring is a
plain DataFrame transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.functions.text import trim_upper, with_normalized
from topiclake.schemas import GAUGES

# Load state names, from the lowest to the highest mean gauge level.
LOAD_STATES = ["idle", "normal", "saturated"]
# Levels a log record can be trained on.
KNOWN_LEVELS = ["INFO", "WARN", "ERROR"]


def host_metric_clusters(metricas: DataFrame, seed: int = 7, tol: float = 1e-4) -> DataFrame:
    """Assign every complete reading to one of three load states by k-means.

    k-means (k-means|| start, Lloyd iterations until the centers move less
    than ``tol``) runs on (cpu, memoria, disco).  States are named by
    ranking the centers on their mean gauge level.  Readings with a missing
    gauge cannot be placed and are left out.
    """
    rows = metricas.where(F.col("cpu").isNotNull() & F.col("memoria").isNotNull() & F.col("disco").isNotNull())
    features = VectorAssembler(inputCols=GAUGES, outputCol="features").transform(rows)
    spark = metricas.sparkSession
    schema = "cluster int, state string, center_cpu double, center_memoria double, center_disco double"
    # As many states as there are distinct readings, up to three (a bounded check).
    k = rows.select(*GAUGES).distinct().limit(len(LOAD_STATES)).count()
    if k < 2:
        means = rows.agg(*[F.avg(g) for g in GAUGES]).first()
        centers_rows = [] if k == 0 else [(0, "normal", *[float(x) for x in means])]
        names = spark.createDataFrame(centers_rows, schema)
        assigned = features.withColumn("cluster", F.lit(0))
    else:
        iterations = 50
        kmeans = KMeans(k=k, seed=seed, tol=tol, featuresCol="features")
        model = kmeans.setMaxIter(iterations).fit(features)
        while model.summary.numIter >= iterations:  # the centers still moved
            iterations *= 4
            model = kmeans.setMaxIter(iterations).fit(features)
        centers = model.clusterCenters()
        order = sorted(range(len(centers)), key=lambda i: float(sum(centers[i])))
        states = LOAD_STATES if len(order) == 3 else ["idle", "saturated"]
        names = spark.createDataFrame(
            [(int(c), states[rank], *[float(x) for x in centers[c]]) for rank, c in enumerate(order)], schema
        )
        assigned = model.transform(features).withColumnRenamed("prediction", "cluster")
    dist = F.sqrt(sum((F.col(g) - F.col(f"center_{g}")) ** 2 for g in GAUGES))
    return assigned.join(F.broadcast(names), "cluster").select(
        "timestamp", *GAUGES, "state", "center_cpu", "center_memoria", "center_disco", dist.alias("distance")
    )


def log_level_model(logs: DataFrame, seed: int = 11, holdout: float = 0.2):
    """Train a text classifier for log levels; returns (model, labelled rows, held-out accuracy).

    Features: word tokens of the message, hashed term frequencies weighted
    by inverse document frequency.  Model: multinomial logistic regression.
    Rows whose level (trimmed, upper-cased) is one of INFO, WARN, ERROR are
    labelled; a seeded split holds ``holdout`` of them out for accuracy.
    """
    rows = logs.where(F.col("mensaje").isNotNull()).withColumn("level", trim_upper(F.col("nivel")))
    labelled = rows.where(F.col("level").isin(KNOWN_LEVELS))
    train, test = labelled.randomSplit([1.0 - holdout, holdout], seed=seed)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="level", outputCol="label", stringOrderType="alphabetAsc"),
            RegexTokenizer(inputCol="mensaje", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=50, regParam=1e-3),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return model, rows, float(accuracy) if accuracy is not None else None


def log_level_classifier(logs: DataFrame, flag_probability: float = 0.9, seed: int = 11) -> DataFrame:
    """Predicted level of every log record with a message, and a mislabel flag.

    A record is flagged when its written level is a known one, the model
    predicts another level, and gives that prediction at least
    ``flag_probability``.  ``holdout_accuracy`` reports the model's accuracy
    on labelled records it did not see in training.
    """
    rows = logs.where(F.col("mensaje").isNotNull()).withColumn("level", trim_upper(F.col("nivel")))
    known_levels = [
        r[0] for r in rows.where(F.col("level").isin(KNOWN_LEVELS)).select("level").distinct().collect()
    ]
    if len(known_levels) < 2:
        # Nothing to learn from: no labelled record, or a single level.
        predicted = F.lit(known_levels[0] if known_levels else None).cast("string")
        return rows.select(
            "timestamp", "servicio", "nivel", "mensaje",
            predicted.alias("predicted_level"),
            F.when(predicted.isNotNull(), F.lit(1.0)).alias("confidence"),
            F.lit(False).alias("flagged"),
            F.lit(None).cast("double").alias("holdout_accuracy"),
        )
    model, rows, accuracy = log_level_model(logs, seed=seed)
    labels = list(model.stages[0].labelsArray[0])
    features_and_model = PipelineModel(stages=model.stages[1:])
    scored = features_and_model.transform(rows)
    predicted = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    confidence = F.array_max(vector_to_array("probability"))
    written = F.col("level")
    known = written.isin(KNOWN_LEVELS)
    return scored.select(
        "timestamp",
        "servicio",
        "nivel",
        "mensaje",
        predicted.alias("predicted_level"),
        confidence.alias("confidence"),
        F.coalesce(known & (predicted != written) & (confidence >= flag_probability), F.lit(False)).alias(
            "flagged"
        ),
        F.lit(accuracy).alias("holdout_accuracy"),
    )


def _join_on_groups(left: DataFrame, right: DataFrame, group: list[str]) -> DataFrame:
    """Inner join on ``group`` where a null key matches a null key."""
    renamed = right.select(*[F.col(c).alias(f"{c}_r") for c in group], *[c for c in right.columns if c not in group])
    cond = [left[c].eqNullSafe(renamed[f"{c}_r"]) for c in group]
    return left.join(renamed, cond).drop(*[f"{c}_r" for c in group])


def sales_anomaly_scores(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Robust z-scores of each sale's amount and quantity within its (branch, product).

    Per group, the median and the median absolute deviation (MAD) of monto
    and cantidad are estimated with ``percentile_approx`` (a mergeable
    sketch, so a very large group is summarized map-side).  A value's score
    is |x - median| / (1.4826 * MAD); 1.4826 makes the MAD match a standard
    deviation for normal data.  ``score`` is the larger of the two and a
    sale is ``unusual`` above 3.5.  Groups with no spread score 0 for
    values at the median and are left unscored otherwise.

    ``sales`` needs id_transaccion, sucursal, producto, monto and cantidad.
    """
    keyed = with_normalized(sales, "sucursal", "_branch")
    keyed = with_normalized(keyed, "producto", "_product")
    group = ["_branch", "_product"]
    med = keyed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("group_sales"),
        F.percentile_approx("monto", 0.5, accuracy).alias("_m_amount"),
        F.percentile_approx("cantidad", 0.5, accuracy).alias("_m_qty"),
    )
    with_med = _join_on_groups(keyed, med, group)
    dev = with_med.withColumn("_d_amount", F.abs(F.col("monto") - F.col("_m_amount"))).withColumn(
        "_d_qty", F.abs(F.col("cantidad") - F.col("_m_qty"))
    )
    mad = dev.groupBy(*group).agg(
        F.percentile_approx("_d_amount", 0.5, accuracy).alias("_mad_amount"),
        F.percentile_approx("_d_qty", 0.5, accuracy).alias("_mad_qty"),
    )
    both = _join_on_groups(dev, mad, group)

    def robust(d: str, m: str):
        return F.when(F.col(m) > 0, F.col(d) / (F.lit(1.4826) * F.col(m))).when(F.col(d) == 0, F.lit(0.0))

    scored = both.withColumn("amount_score", robust("_d_amount", "_mad_amount")).withColumn(
        "quantity_score", robust("_d_qty", "_mad_qty")
    )
    score = F.greatest("amount_score", "quantity_score")
    return scored.select(
        "id_transaccion",
        F.col("_branch").alias("sucursal"),
        F.col("_product").alias("producto"),
        "monto",
        "cantidad",
        "group_sales",
        F.col("_m_amount").alias("median_amount"),
        F.col("_m_qty").cast("double").alias("median_quantity"),
        "amount_score",
        "quantity_score",
        score.alias("score"),
        F.coalesce(score > 3.5, F.lit(False)).alias("unusual"),
    )
