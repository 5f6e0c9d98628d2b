"""Machine learning jobs that predict missing point classes, building heights and block-only flags.

Each job holds out a fifth of its examples as a test set, saves its model, predicts with the
reloaded model and writes evaluation metrics for the test set.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.functions.basics import height_percentile
from gableworks.functions.lidar import (
    BUILDING,
    GROUND,
    NEVER_CLASSIFIED,
    POSITION,
    VEGETATION,
)
from gableworks.operators import descriptors
from gableworks.operators.descriptors import BUILDING_FEATURES, POINT_FEATURES
from gableworks.operators.frames import repartition_evenly, derive, summarise
from gableworks.plans.area import SurveyedArea, read_buildings, read_points
from gableworks.sources.editions import commit_version, new_version_path, save_table
from gableworks.sources.workspace import (
    materialise,
    resolve_output_folder,
    with_temp_table_cleanup,
)

POINT_CLASSES = (GROUND, VEGETATION, BUILDING)
DEFAULT_HEIGHT = 3.0
SEED = 7

# Vegetation is a minority class among labelled points and would be under-predicted without extra weight.
_VEGETATION_WEIGHT = 3.0
# Mean neighbour height features: name -> (cell size in mm, SQL expression that groups similar buildings).
_NEIGHBOUR_HEIGHT_FEATURES = {
    "height_next_door": (15_000, "area < 20"),
    "height_in_street": (60_000, "floor(ln(area))"),
    "height_in_district": (400_000, "floor(ln(area))"),
}


def _dataset_split_sql(label_column: str) -> str:
    return f"CASE WHEN {label_column} IS NULL THEN 'fill' WHEN fid % 5 = 0 THEN 'test' ELSE 'train' END"


def _fit_and_transform(
    estimator: Estimator,
    feature_columns: Iterable[str],
    train_df: DataFrame,
    df: DataFrame,
    output: str,
) -> DataFrame:
    """Fit on ``train_df``, save the model, and transform ``df`` with the reloaded model."""
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    version_path = new_version_path(f"{output}/model")
    model.save(version_path)
    commit_version(version_path, {"inputs": assembler.getInputCols()})
    return type(model).load(version_path).transform(assembler.transform(df))


def _repartition_deterministically(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort by ``keys``, so that an estimator's random sampling is reproducible."""
    return repartition_evenly(df, *keys).sortWithinPartitions(*keys)


def _training_buildings(df: DataFrame) -> DataFrame:
    return _repartition_deterministically(df.filter("role = 'train'"), "bid")


def _training_points(points: DataFrame) -> DataFrame:
    """Aggregate points into one weighted training example per distinct class and feature vector."""
    keys = ["classification", *POINT_FEATURES]
    train_df = derive(
        summarise(points, keys, n="count(*)"),
        label=f"array_position(array{POINT_CLASSES}, classification) - 1",
        weight=f"n * IF(classification = {VEGETATION}, {_VEGETATION_WEIGHT}D, 1D)",
    )
    return _repartition_deterministically(train_df, *keys)


@with_temp_table_cleanup
def learn_point_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify unlabelled and held-out points as ground, vegetation or building."""
    output = resolve_output_folder(spark, output, "point-classes")
    output_columns = ["file_id", *POSITION, "classification"]
    points = descriptors.extract_point_features(
        read_points(spark, data_dir), output_columns
    )
    points = materialise(
        points.filter(f"classification IN {(NEVER_CLASSIFIED, *POINT_CLASSES)}"),
        "described",
    )
    is_train = f"classification != {NEVER_CLASSIFIED} AND file_id % 5 != 0"
    inference_df = points.filter(f"NOT ({is_train})")
    if points.filter(is_train).isEmpty():
        inference_df = derive(
            inference_df, prediction=str(POINT_CLASSES.index(BUILDING))
        )
    else:
        tree = DecisionTreeClassifier(maxDepth=9, minInstancesPerNode=5, seed=SEED)
        tree.setParams(weightCol="weight", probabilityCol="", rawPredictionCol="")
        train_df = _training_points(points.filter(is_train))
        inference_df = _fit_and_transform(
            tree, POINT_FEATURES, train_df, inference_df, output
        )
    predicted_sql = f"smallint(array{POINT_CLASSES}[int(prediction)]) AS predicted"
    predictions = save_table(
        inference_df.selectExpr(*output_columns, predicted_sql), f"{output}/points"
    )
    test_df = predictions.filter(f"classification != {NEVER_CLASSIFIED}")
    save_table(
        summarise(test_df, ["classification", "predicted"], n_points="count(*)"),
        f"{output}/quality",
    )
    return predictions


def predict_heights(buildings: DataFrame, output: str) -> DataFrame:
    """Predict each building's height from its shape and the ``height_mm`` of buildings in the training set."""
    buildings = materialise(
        derive(buildings, role=_dataset_split_sql("height_mm")), "measured-buildings"
    )
    df = descriptors.extract_building_features(buildings)
    train_height_sql = "IF(role = 'train', height_mm, NULL)"
    for name, (cell_mm, group_sql) in _NEIGHBOUR_HEIGHT_FEATURES.items():
        df = df.join(
            descriptors.neighbourhood_mean(
                buildings, name, train_height_sql, cell_mm, group_sql
            ),
            "bid",
        )
    feature_columns = [*BUILDING_FEATURES, *_NEIGHBOUR_HEIGHT_FEATURES, "low_lod"]
    df = materialise(
        df.selectExpr(
            "bid",
            "role",
            "height_mm",
            f"ln({train_height_sql} / 1000) AS label",
            *feature_columns,
        ),
        "described",
    )

    median_mm = df.selectExpr(
        height_percentile("height_mm", 50, "role = 'train'")
    ).first()[0]
    if median_mm is None:
        df = derive(df, predicted=f"{DEFAULT_HEIGHT}D")
    else:
        forest = RandomForestRegressor(
            numTrees=24,
            maxDepth=8,
            maxBins=48,
            minInstancesPerNode=2,
            featureSubsetStrategy="0.5",
            seed=SEED,
        )
        df = _fit_and_transform(
            forest, feature_columns, _training_buildings(df), df, output
        )
        df = derive(df, predicted="exp(prediction)")
    heights = save_table(
        df.selectExpr("bid", "role", "height_mm / 1000 AS height", "predicted"),
        f"{output}/heights",
    )
    metrics = summarise(
        heights.filter("role = 'test'").withColumn(
            "median_mm", F.lit(median_mm).cast("bigint")
        ),
        [],
        n_test="count(*)",
        mean_error="avg(abs(predicted - height))",
        mean_error_of_median="avg(abs(median_mm / 1000 - height))",
    )
    save_table(metrics, f"{output}/quality")
    return heights


@with_temp_table_cleanup
def learn_missing_heights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute heights for buildings without survey coverage, so that the city model is complete."""
    blocks = SurveyedArea.read(spark, data_dir).blocks
    buildings = derive(
        blocks, height_mm="IF(block_status = 'ok', top_mm - ground_mm, NULL)"
    )
    return predict_heights(buildings, resolve_output_folder(spark, output, "heights"))


@with_temp_table_cleanup
def learn_low_lod_flag(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score how likely each building is to be a greenhouse or warehouse, and propose its block-only flag."""
    output = resolve_output_folder(spark, output, "block-only-flags")
    df = descriptors.extract_building_features(
        read_buildings(spark, data_dir)
    ).selectExpr(
        "bid",
        f"{_dataset_split_sql('kas_warenhuis')} AS role",
        "kas_warenhuis AS flag",
        *BUILDING_FEATURES,
    )
    df = derive(materialise(df, "described"), label="double(flag)")
    class_counts = dict(df.filter("role = 'train'").groupBy("flag").count().collect())
    if len(class_counts) < 2:
        df = derive(df, score="0D")
    else:
        # Upweight the rare positive class, but only by the square root of the imbalance so label noise cannot dominate.
        weight = f"IF(flag, sqrt({class_counts[False]} / {class_counts[True]}), 1D)"
        forest = RandomForestClassifier(
            numTrees=40,
            maxDepth=5,
            minInstancesPerNode=3,
            weightCol="weight",
            seed=SEED,
        )
        train_df = derive(_training_buildings(df), weight=weight)
        df = _fit_and_transform(forest, BUILDING_FEATURES, train_df, df, output)
        df = df.withColumn("score", vector_to_array("probability")[1])
    predictions = df.selectExpr(
        "bid", "role", "flag AS label", "score", "score >= 0.5 AS proposed"
    )
    predictions = save_table(predictions, f"{output}/scores")

    test_df = predictions.filter("role = 'test'")
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        derive(test_df, label="double(label)")
    )
    metrics = summarise(
        test_df,
        [],
        n_test="count(*)",
        n_flagged="count_if(label)",
        n_right="count_if(label = proposed)",
    )
    save_table(
        metrics.withColumn("area_under_roc", F.lit(roc_auc)), f"{output}/quality"
    )
    return predictions
