"""Supervised classification of pixels with an MLlib random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..grid import Grid


def split_uniform(key: str = "point_id", seed: int = 0) -> F.Column:
    """Uniform draw in [0, 1) from the first 8 hex digits of md5(seed:key).

    It depends only on the seed and the key, never on partitioning.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_train_test(df: DataFrame, key: str = "point_id", frac: float = 0.6,
                     seed: int = 0) -> DataFrame:
    """Adds ``u`` and ``train`` (u < frac)."""
    return df.withColumn("u", split_uniform(key, seed)).withColumn(
        "train", F.col("u") < F.lit(float(frac)))


def points_to_pixels(points: DataFrame, grid: Grid, x: str = "x", y: str = "y") -> DataFrame:
    return points.withColumn("px", grid.col_of(x)).withColumn("py", grid.row_of(y))


def sample_regions(points: DataFrame, image: DataFrame, grid: Grid, bands,
                   x: str = "x", y: str = "y") -> DataFrame:
    """Band values under each point; points off the image or masked drop."""
    p = points_to_pixels(points, grid, x, y)
    img = image.select("px", "py", *bands).where(
        F.greatest(*[F.col(b).isNull() for b in bands]) == F.lit(False))
    return p.join(img, ["px", "py"])


def train_forest(samples: DataFrame, bands, label: str = "label", trees: int = 50,
                 seed: int = 7, max_depth: int = 10) -> PipelineModel:
    """Fit a random forest of ``trees`` trees on the given band columns."""
    asm = VectorAssembler(inputCols=list(bands), outputCol="_features", handleInvalid="skip")
    rf = RandomForestClassifier(numTrees=trees, seed=seed, maxDepth=max_depth,
                                featuresCol="_features", labelCol="_label",
                                predictionCol="_prediction")
    data = samples.withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[asm, rf]).fit(data)


def classify(model: PipelineModel, df: DataFrame, out: str = "classification") -> DataFrame:
    """Predict a class for every row with all bands present (others are skipped)."""
    pred = model.transform(df)
    keep = [c for c in df.columns]
    return pred.select(*keep, F.col("_prediction").cast("int").alias(out))


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts of (actual, predicted) pairs that occur."""
    return df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))


def accuracy(matrix: DataFrame) -> DataFrame:
    """Overall accuracy, Cohen's kappa and the number of points, in one row.

    Row and column totals per class come from one union and aggregation, so
    no join is needed; the result is NULL for an empty matrix.
    """
    zero = F.lit(0).cast("long")
    as_row = matrix.select(F.col("actual").alias("k"), F.col("n").alias("r"), zero.alias("c"),
                           F.when(F.col("actual") == F.col("predicted"), F.col("n"))
                           .otherwise(zero).alias("d"))
    as_col = matrix.select(F.col("predicted").alias("k"), zero.alias("r"),
                           F.col("n").alias("c"), zero.alias("d"))
    per_class = as_row.unionByName(as_col).groupBy("k").agg(
        F.sum("r").alias("r"), F.sum("c").alias("c"), F.sum("d").alias("d"))
    t = per_class.agg(F.sum("r").alias("N"), F.sum("d").alias("D"),
                      F.sum(F.col("r").cast("double") * F.col("c")).alias("RC"))
    acc = F.try_divide(F.col("D").cast("double"), F.col("N").cast("double"))
    pe = F.try_divide(F.col("RC"), (F.col("N") * F.col("N")).cast("double"))
    kappa = F.try_divide(acc - pe, 1 - pe)
    return t.select(acc.alias("accuracy"), kappa.alias("kappa"),
                    F.coalesce(F.col("N"), zero).cast("long").alias("n"))


def balanced_sample(candidates: DataFrame, label: str, key: list[str], n: int, seed: int = 0) -> DataFrame:
    """``n`` rows of each label, drawn at random, or all if there are fewer.

    Those with the smallest hashes of seed and key are taken, so the draw
    depends on nothing else.  Parts of a label are cut down first, so no task
    gets all of its rows.
    """
    drawn = candidates.withColumn("_draw", F.xxhash64(F.lit(seed), label, *key))
    parts = [F.col(label), F.pmod(F.xxhash64("_draw"), F.lit(64))]
    for by in (parts, parts[:1]):
        place = F.row_number().over(Window.partitionBy(*by).orderBy("_draw", *key))
        drawn = drawn.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")
    return drawn.drop("_draw")
