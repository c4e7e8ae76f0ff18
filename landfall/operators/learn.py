"""Models trained with Spark ML: weather clusters and a commodity-text classifier.

Both train by distributed passes (Lloyd iterations for k-means over the
weighted distinct readings, one aggregation per class for naive Bayes); only
the fitted model, whose size depends on ``k`` or on the number of classes and
hashed features and not on the number of rows, reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import cut_lineage


def weather_clusters(readings: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster readings by (temp, wind), standardised, with k-means.

    Readings whose temp or wind is NaN or infinite are left out of training and
    get a null cluster. Returns ``line_id, month, temp, wind, cluster`` and the
    cluster's centre in original units (``center_temp``, ``center_wind``): the
    mean of its readings.

    Many readings share the same (temp, wind) pair, so k-means is fitted on
    the distinct pairs weighted by their number of readings, which gives the
    same Lloyd steps as fitting every reading while each iteration reads only
    the (written) table of pairs. Each column is standardised by its exact
    mean and sample standard deviation over all usable readings. Every
    reading is then assigned to its nearest centre where it is scanned.
    """
    finite = ~F.isnan("temp") & ~F.isnan("wind") & (F.abs("temp") < float("inf")) & (F.abs("wind") < float("inf"))
    usable = readings.where(finite)
    moments = usable.agg(F.avg("temp").alias("mt"), F.stddev("temp").alias("st"),
                         F.avg("wind").alias("mw"), F.stddev("wind").alias("sw")).first()

    def scaled(column: str, mean: float | None, sd: float | None):
        # A constant (or single) column is only centred.
        return (F.col(column) - F.lit(mean or 0.0)) / F.lit(sd if sd else 1.0)

    features = VectorAssembler(inputCols=["_t", "_w"], outputCol="_features")

    def with_features(df: DataFrame) -> DataFrame:
        return features.transform(df.withColumn("_t", scaled("temp", moments["mt"], moments["st"]))
                                    .withColumn("_w", scaled("wind", moments["mw"], moments["sw"])))

    pairs = cut_lineage(usable.groupBy("temp", "wind").agg(F.count(F.lit(1)).alias("n")),
                        "weather_cluster_pairs")
    model = KMeans(featuresCol="_features", predictionCol="cluster", weightCol="n",
                   k=k, seed=seed, maxIter=max_iter).fit(with_features(pairs))
    # One row per cluster: k rows, so broadcasting them is always safe.
    centres = (model.transform(with_features(pairs)).groupBy("cluster")
               .agg((F.sum(F.col("temp") * F.col("n")) / F.sum("n")).alias("center_temp"),
                    (F.sum(F.col("wind") * F.col("n")) / F.sum("n")).alias("center_wind")))
    clustered = (model.transform(with_features(usable))
                 .join(F.broadcast(centres), "cluster")
                 .select("line_id", "month", "temp", "wind", "cluster", "center_temp", "center_wind"))
    left_out = readings.where(~finite).select(
        "line_id", "month", "temp", "wind", F.lit(None).cast("int").alias("cluster"),
        F.lit(None).cast("double").alias("center_temp"), F.lit(None).cast("double").alias("center_wind"))
    return clustered.unionByName(left_out)


def category_classifier(num_features: int = 1 << 14, smoothing: float = 1.0,
                        weight_col: str | None = None) -> Pipeline:
    """Words of the commodity text -> hashed term counts -> multinomial naive
    Bayes, each training row counting ``weight_col`` times when given."""
    bayes = NaiveBayes(featuresCol="_tf", labelCol="_label", predictionCol="_prediction",
                       modelType="multinomial", smoothing=smoothing)
    if weight_col:
        bayes = bayes.setWeightCol(weight_col)
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="_label", handleInvalid="keep"),
        RegexTokenizer(inputCol="commodity", outputCol="_words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        bayes,
    ])


def category_from_commodity_text(records: DataFrame, test_fraction: float = 0.2,
                                 seed: int = 11) -> DataFrame:
    """Predict the category of every record from the words of its commodity
    description.

    Descriptions repeat across countries and years, so the model learns from a
    part of the descriptions, whatever records hold them, and never sees the
    others. Returns ``line_id, commodity, category, predicted_category`` and
    ``held_out``, which is true for the records of unseen descriptions: only
    those tell how well the model predicts.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), F.lower("commodity")), F.lit(10_000))
    used = records.select("line_id", "commodity", "category",
                          (part < round(test_fraction * 10_000)).alias("held_out"))
    # Training on each distinct (text, category) weighted by its number of
    # records gives the same term counts per class as training on every
    # record, and the model passes then read a small written table.
    examples = cut_lineage(used.where(~F.col("held_out")).groupBy("commodity", "category")
                           .agg(F.count(F.lit(1)).cast("double").alias("_weight")),
                           "category_training_examples")
    model = category_classifier(weight_col="_weight").fit(examples)
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted_category",
                             labels=model.stages[0].labels)
    return (to_label.transform(model.transform(used))
            .select("line_id", "commodity", "category", "predicted_category", "held_out"))
