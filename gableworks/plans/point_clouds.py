"""Jobs that compute point cloud metrics per survey, per building and between surveys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gableworks.functions.lidar import POSITION
from gableworks.operators import coverage, crops, selection
from gableworks.operators.crops import CROP_KEYS
from gableworks.operators.frames import derive
from gableworks.operators.plots import plot_key
from gableworks.operators.surveys import file_inventory, height_offsets, surveyed_area
from gableworks.plans.area import SurveyedArea, read_buildings, read_points
from gableworks.settings import Settings, Survey
from gableworks.sources.tables import read_surveys
from gableworks.sources.workspace import materialise, with_temp_table_cleanup


def _read_lazy_crops(
    spark: SparkSession, data_dir: str, surveys: Sequence[Survey]
) -> DataFrame:
    """Return the cropped points without materialising them, for jobs that read them only once."""
    return crops.crop_points(
        read_points(spark, data_dir), read_buildings(spark, data_dir), surveys
    )


def _filled_cells(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[Survey]]:
    """Return the buildings, their occupied raster cells per survey, and the surveys."""
    surveys = read_surveys(spark, data_dir)
    buildings = read_buildings(spark, data_dir)
    cropped = crops.crop_points(read_points(spark, data_dir), buildings, surveys)
    return (
        buildings,
        materialise(coverage.max_heights_from_crops(cropped, surveys), "tops"),
        surveys,
    )


def survey_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue every point cloud file, to find faulty deliveries before a run."""
    return file_inventory(read_points(spark, data_dir), read_surveys(spark, data_dir))


def survey_height_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the vertical bias between surveys per tile, so that it is not mistaken for real change."""
    return height_offsets(read_points(spark, data_dir), read_surveys(spark, data_dir))


def approx_surveyed_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each survey's covered area and point density in a single pass, without cropping."""
    return surveyed_area(read_points(spark, data_dir), read_surveys(spark, data_dir))


def crop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each survey to each footprint, with a 2 m buffer to include the surrounding ground."""
    cropped = _read_lazy_crops(spark, data_dir, read_surveys(spark, data_dir))
    return cropped.select(*CROP_KEYS, *POSITION, "classification", "inside")


def rasterise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterise each building's crops into 0.5 m cells with point counts and height ranges."""
    cropped = _read_lazy_crops(spark, data_dir, read_surveys(spark, data_dir))
    return crops.rasterise(
        derive(cropped, plot=plot_key()), ["plot"], together=["bid", "plot"]
    ).drop("plot")


def point_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points per square metre of footprint for each building and survey."""
    surveys = read_surveys(spark, data_dir)
    cropped = _read_lazy_crops(spark, data_dir, surveys)
    return coverage.point_densities(read_buildings(spark, data_dir), cropped, surveys)


@with_temp_table_cleanup
def nodata_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each footprint that has no points, per survey."""
    area = SurveyedArea.read(spark, data_dir)
    return materialise(
        area.coverage.select(*CROP_KEYS, "n_cells", "n_empty", "fraction"), "fractions"
    )


@with_temp_table_cleanup
def nodata_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the radius of the largest coverage gap for each building and survey."""
    return coverage.gap_radii(*_filled_cells(spark, data_dir))


@with_temp_table_cleanup
def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each survey's coverage of a roof, and how much of each gap other surveys cover."""
    return coverage.connected_gaps(
        coverage.empty_cells(*_filled_cells(spark, data_dir))
    )


def acquisition_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquisition year for each building and survey, and how it was determined."""
    surveys = read_surveys(spark, data_dir)
    crop_stats = crops.summarise_crops(
        _read_lazy_crops(spark, data_dir, surveys), surveys
    )
    return crop_stats.select(*CROP_KEYS, "survey_year", "basis")


def ground_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground elevation for each building and survey."""
    return crops.ground_levels(
        _read_lazy_crops(spark, data_dir, read_surveys(spark, data_dir))
    )


def approx_roof_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate roof height percentiles per building and survey, using constant memory per roof."""
    cropped = _read_lazy_crops(spark, data_dir, read_surveys(spark, data_dir))
    return crops.approximate_roof_heights(cropped)


@with_temp_table_cleanup
def detect_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag buildings that were built, raised or demolished between two surveys."""
    area = SurveyedArea.read(spark, data_dir)
    return materialise(
        coverage.detect_survey_changes(area.tallies, area.comparisons), "changes"
    )


@with_temp_table_cleanup
def select_pointcloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a survey for each building by preference, coverage and date, and report the reason."""
    area = SurveyedArea.read(spark, data_dir)
    return selection.with_chosen_survey(area.buildings.select("bid"), area.choices)


@with_temp_table_cleanup
def building_job_records(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each building's survey, ground elevation, reconstruction route, parameters and file names."""
    area = SurveyedArea.read(spark, data_dir, settings.columns)
    return selection.build_job_records(area.blocks, area.surveys, settings)


@with_temp_table_cleanup
def thin_dense_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each roof uniformly and deterministically to at most four positions per square metre."""
    return materialise(
        crops.downsample_positions(SurveyedArea.read(spark, data_dir).roof_positions()),
        "thinned",
    )
