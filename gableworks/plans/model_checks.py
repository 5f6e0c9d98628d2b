"""Jobs that extract, measure and validate the geometry of finished models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gableworks.operators import intersections, models
from gableworks.operators.models import FACE_KEYS, SOLID_KEYS
from gableworks.plans.city_features import read_features
from gableworks.sources.editions import save_table
from gableworks.sources.workspace import (
    materialise,
    resolve_output_folder,
    with_temp_table_cleanup,
)


def _read_solids(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.feature_solids(read_features(spark, data_dir))


def model_faces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one table of all faces at all levels of detail, with rings, semantic class and area."""
    faces = models.solid_faces(_read_solids(spark, data_dir)).drop("normals")
    return save_table(faces, resolve_output_folder(spark, output, "faces")).selectExpr(
        *FACE_KEYS, "object_id", "sem", "surface", "size(rings) AS n_rings", "area"
    )


def triangulate_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangulate every face, including concave faces and faces with holes."""
    faces = models.with_triangles(models.solid_faces(_read_solids(spark, data_dir)))
    return faces.select(*FACE_KEYS, "n_triangles", "nx", "ny", "nz", "triangles")


def solid_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume and the roof, wall and floor areas of each building at each level of detail."""
    return models.building_models(_read_solids(spark, data_dir)).drop(
        "run_id", "errors"
    )


def validate_solids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each solid for degenerate rings, non-planar faces, an unclosed shell and incorrect orientation."""
    solids = models.measure_solids(_read_solids(spark, data_dir))
    return solids.selectExpr(
        *SOLID_KEYS, "array_join(errors, ',') AS errors", "size(errors) = 0 AS valid"
    )


@with_temp_table_cleanup
def find_self_intersections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the faces that intersect themselves or each other, and add their counts to the validity report."""
    solids = models.measure_solids(_read_solids(spark, data_dir)).select(
        *SOLID_KEYS, "faces", "errors"
    )
    solids = materialise(solids, "solids")
    faces = materialise(intersections.judge_faces(solids), "faces")
    defects = save_table(
        intersections.find_flaws(faces),
        resolve_output_folder(spark, output, "self-intersections"),
    )
    return intersections.with_flaw_counts(solids, faces, defects).selectExpr(
        *SOLID_KEYS,
        "n_untested",
        "n_crossed",
        "n_pairs",
        "array_join(errors, ',') AS errors",
    )


def model_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid model counts and volume deviations per run and level of detail."""
    metrics = models.building_models(_read_solids(spark, data_dir))
    metrics = metrics.select("bid", "lod", "run_id", "volume", "errors")
    return models.quality_report(materialise(metrics, "models"))
