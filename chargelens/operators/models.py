"""Models that impute missing AC prices and operational statuses in the station table.

Both are ridge-penalised linear models over hashed features. Hashing needs no vocabulary and no
join on skewed keys such as operator or city, and it handles unseen and null values.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.functions.categories import location_type, power_band_no
from chargelens.sources.scratch import checkpoint_with_metrics, new_scratch_path

HOLDOUT_MODULUS = 5
NUM_HASHED_FEATURES = 1 << 15
MAX_ITERATIONS = 25

# Regularisation strength: a category with this many stations has its price effect shrunk by half.
PRICE_REGULARIZATION = 3.0
STATUS_REGULARIZATION = 5.0

# Dates are encoded as years since this epoch, clamped so that outliers cannot dominate.
_EPOCH, _MAX_YEARS = "2020-01-01", 25.0

_PRICE_COLUMN = "ac_price_huf_kwh"


def estimate_ac_prices(stations: DataFrame, connectors: DataFrame) -> DataFrame:
    """Predict ``estimated_price`` for paid stations from operator, location, age and equipment."""
    features = {
        "operator": F.col("operator"),
        "county": F.col("county"),
        "city": F.col("city"),
        "location_type": location_type(F.col("city")),
        "pay_at_location": F.col("is_pay_at_location"),
        "membership": F.col("is_membership_required"),
        **_equipment_features(),
        **_date_features("creation_date"),
    }
    paid = stations.filter(~F.col("is_free"))
    dataset, training, train_count = _prepare_training_data(
        paid, connectors, _PRICE_COLUMN, features
    )
    if not train_count:
        return dataset.drop("features").withColumn("estimated_price", F.lit(0.0))

    # Winsorise prices so that zeros and data entry errors do not distort the fit.
    price = F.col(_PRICE_COLUMN).cast("double")
    (low, high), stddev = training.agg(
        F.percentile_approx(price, [0.01, 0.99]), F.stddev_pop(price)
    ).first()
    regression = LinearRegression(
        predictionCol="estimated_price",
        regParam=PRICE_REGULARIZATION * stddev / train_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = regression.fit(training.withColumn("label", _clamp(price, low, high)))
    return model.transform(dataset).drop("features")


def compute_holdout_mae(estimates: DataFrame) -> DataFrame:
    """Return one row with the holdout mean absolute error of the model and of a median baseline."""
    price = F.col(_PRICE_COLUMN).cast("double")
    frequencies = estimates.filter(~F.col("held_out")).groupBy(_PRICE_COLUMN).count()
    median = frequencies.agg(F.percentile(price, 0.5, F.col("count"))).scalar()
    return (
        estimates.filter("held_out")
        .withColumn("median", median)
        .agg(
            F.count("*").alias("held_out_count"),
            F.avg(F.abs(F.col("estimated_price") - price)).alias("model_error"),
            F.avg(F.abs(F.col("median") - price)).alias("median_error"),
        )
    )


def predict_out_of_service(stations: DataFrame, connectors: DataFrame) -> DataFrame:
    """Predict ``down_probability`` for every station from its operator, dates and equipment."""
    features = {
        "operator": F.col("operator"),
        "location_type": location_type(F.col("city")),
        **_equipment_features(),
        **_date_features("creation_date"),
        **_date_features("last_verified_date"),
    }
    dataset, training, train_count = _prepare_training_data(
        stations, connectors, "is_operational", features
    )
    if not train_count:
        return dataset.drop("features").withColumn("down_probability", F.lit(0.5))

    regression = LogisticRegression(
        family="binomial",
        regParam=STATUS_REGULARIZATION / train_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    # Save and reload: a newly fitted model references the session, so tasks cannot serialise it.
    path = new_scratch_path(stations.sparkSession, "status-model")
    regression.fit(training.withColumn("label", _is_down())).save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(dataset).select(
        *dataset.drop("features").columns,
        vector_to_array(F.col("probability"))[1].alias("down_probability"),
    )


def compute_holdout_auc(scores: DataFrame) -> float:
    """Return the area under the ROC curve on the holdout set."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="down_probability")
    return evaluator.evaluate(scores.filter("held_out").withColumn("label", _is_down()))


def _prepare_training_data(
    stations: DataFrame, connectors: DataFrame, target: str, features: dict[str, Column]
) -> tuple[DataFrame, DataFrame, int]:
    """Return all stations with ``features`` and ``held_out``, the training set, and its size."""
    equipment = connectors.groupBy("station_id").agg(
        F.max(power_band_no(F.col("power_kw"))).alias("band_no"),
        F.bool_or("is_fast_charge_capable").alias("is_fast"),
    )
    in_holdout_bucket = F.pmod(F.xxhash64("station_id"), F.lit(HOLDOUT_MODULUS)) == 0
    is_training = F.isnotnull(target) & ~F.col("held_out")
    raw_features, metrics = checkpoint_with_metrics(
        stations.join(equipment, "station_id", "left").select(
            "station_id",
            target,
            (F.isnotnull(target) & in_holdout_bucket).alias("held_out"),
            *(value.alias(name) for name, value in features.items()),
        ),
        training=F.count_if(is_training),
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    dataset = hasher.transform(raw_features).drop(*features)
    return dataset, dataset.filter(is_training), metrics["training"]


def _equipment_features() -> dict[str, Column]:
    point_count = F.greatest(F.col("num_charging_points"), F.lit(0))
    return {
        "power_band": F.col("band_no").cast("string"),
        "fast_charging": F.col("is_fast"),
        "size": F.log1p(point_count),
    }


def _date_features(column: str) -> dict[str, Column]:
    years = F.zeroifnull(F.datediff(column, F.lit(_EPOCH)) / 365.25)
    return {
        f"{column}_years": _clamp(years, -_MAX_YEARS, _MAX_YEARS),
        f"{column}_unknown": F.isnull(column).cast("double"),
    }


def _is_down() -> Column:
    return (~F.col("is_operational")).cast("double")


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))
