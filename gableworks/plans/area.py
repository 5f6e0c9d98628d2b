"""The pipeline from points and footprints to block models, shared by all point-cloud jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gableworks.functions.lidar import POSITION
from gableworks.operators import coverage, selection
from gableworks.operators.crops import (
    CROP_KEYS,
    crop_points,
    roof_positions,
    summarise_crops,
)
from gableworks.operators.footprints import current_buildings
from gableworks.settings import FootprintColumns, Survey
from gableworks.sources.tables import read_register, read_surveys, read_table
from gableworks.sources.workspace import materialise

CROP_COLUMNS = (
    *CROP_KEYS,
    *POSITION,
    "classification",
    "inside",
    "in_footprint",
    "gps_time",
    "file_year",
)


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the point cloud table."""
    return read_table(spark, data_dir, "cloud_points")


def read_buildings(
    spark: SparkSession, data_dir: str, columns: FootprintColumns = FootprintColumns()
) -> DataFrame:
    """Read the current, valid building footprints from ``data_dir``."""
    return current_buildings(read_register(spark, data_dir), columns)


class RunInputs(NamedTuple):
    """Input tables and survey settings for a pipeline run."""

    register: DataFrame
    points: DataFrame
    surveys: Sequence[Survey]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RunInputs:
        """Read the register, points and survey settings from ``data_dir``."""
        return cls(
            *(
                reader(spark, data_dir)
                for reader in (read_register, read_points, read_surveys)
            )
        )


@dataclass
class SurveyedArea:
    """Buildings and their cropped points. Derived tables are built lazily on first access."""

    buildings: DataFrame
    crops: DataFrame
    surveys: Sequence[Survey]

    @classmethod
    def crop(
        cls, buildings: DataFrame, points: DataFrame, surveys: Sequence[Survey]
    ) -> SurveyedArea:
        """Materialise the spatial join once, so downstream steps read only the columns they need."""
        buildings = materialise(buildings, "buildings")
        crops = crop_points(points, buildings, surveys).select(*CROP_COLUMNS)
        return cls(buildings, materialise(crops, "crops"), surveys)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        columns: FootprintColumns = FootprintColumns(),
    ) -> SurveyedArea:
        """Read the inputs from ``data_dir`` and crop the points to the current buildings."""
        register, points, surveys = RunInputs.read(spark, data_dir)
        return cls.crop(current_buildings(register, columns), points, surveys)

    def store(self, *table_names: str) -> None:
        """Materialise the named tables in order, for reuse by multiple downstream steps."""
        for name in table_names:
            setattr(self, name, materialise(getattr(self, name), name))

    @cached_property
    def tallies(self) -> DataFrame:
        """Point counts and year per building and survey."""
        return summarise_crops(self.crops, self.surveys)

    @cached_property
    def tops(self) -> DataFrame:
        """Each survey's maximum height per footprint cell."""
        return coverage.max_heights_from_crops(self.crops, self.surveys)

    @cached_property
    def comparisons(self) -> DataFrame:
        """Shared and changed cells per building and survey pair."""
        return coverage.compare_surveys(self.tops, self.surveys)

    @cached_property
    def coverage(self) -> DataFrame:
        """Point density and no-data fraction per building and survey."""
        return coverage.measure_coverage(
            self.buildings, self.tallies, self.comparisons, self.surveys
        )

    @cached_property
    def choices(self) -> DataFrame:
        """The selected survey for each building that has one."""
        return materialise(
            selection.choose_surveys(self.coverage, self.surveys), "choices"
        )

    @cached_property
    def blocks(self) -> DataFrame:
        """All buildings with their selected survey and block heights."""
        return materialise(
            selection.measure_blocks(self.buildings, self.choices, self.crops), "blocks"
        )

    @cached_property
    def detailed_choices(self) -> DataFrame:
        """The selected survey for each building routed to detailed reconstruction."""
        choices_with_lod = self.choices.join(
            self.buildings.select("bid", "low_lod"), "bid"
        )
        return (
            selection.with_route(choices_with_lod, self.surveys)
            .filter("NOT block_only")
            .select(*self.choices.columns)
        )

    def roof_positions(self, detailed_only: bool = False) -> DataFrame:
        """Return roof positions from the selected survey, optionally excluding block-only buildings."""
        choices = self.detailed_choices if detailed_only else self.choices
        return roof_positions(selection.chosen_crops(self.crops, choices))
