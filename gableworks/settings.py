"""Run configuration: inputs, column mappings, modelling parameters and output names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

SRID = 2154
IMAGE_MATCHED_SURVEY = "DIM"
SURVEY_KINDS = ("lidar", "dim")


@dataclass(frozen=True)
class FootprintColumns:
    """Register column names for the id, the block-only flag and the construction year."""

    id: str = "identificatie"
    low_lod: str = "kas_warenhuis"
    built_year: str = "oorspronkelijkbouwjaar"


@dataclass(frozen=True)
class Survey:
    """An aerial survey. A lower ``quality`` is preferred; ``year`` overrides its files' dates.

    ``folders`` lists its LAS files, or folders to search non-recursively. It may also be
    a single space-separated string.
    """

    name: str
    quality: int = 0
    year: int | None = None
    force_low_lod: bool = False
    select_only_for_date: bool = False
    folders: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if isinstance(self.folders, str):
            object.__setattr__(
                self, "folders", tuple(filter(None, self.folders.split(" ")))
            )


@dataclass(frozen=True)
class ModelParameters:
    """Roof reconstruction tolerances. Lengths are in metres and ``snap_angle`` is in degrees."""

    plane_k: int = 50
    plane_epsilon: float = 0.2
    plane_min_points: int = 10
    plane_normal_agreement: float = 0.75
    use_ransac: bool = False
    ransac_cluster_epsilon: float = 0.3
    ransac_probability: float = 0.05
    snap_angle: float = 10.0
    snap_offset: float = 0.4
    snap_coplanar: bool = True
    snap_parallel: bool = False
    snap_orthogonal: bool = False
    snap_symmetric: bool = False
    outline_alpha: float = 0.25
    line_epsilon: float = 0.6
    line_distance: float = 0.6
    line_extension: float = 3.0
    data_term: float = 10.0
    clip_ground: bool = True
    step_height: float = 3.0
    check_intersections: bool = False


@dataclass(frozen=True)
class Grid:
    """The CityJSON transform: a coordinate is an integer times ``scale`` plus ``translate``.

    ``srid`` is the EPSG code of the metric CRS shared by all inputs. Nothing is reprojected:
    readers validate it and writers record it.
    """

    scale: tuple[float, float, float] = (0.001, 0.001, 0.001)
    translate: tuple[float, float, float] = (380950.3, 6263549.0, 0.0)
    srid: int = SRID

    @property
    def crs(self) -> str:
        """The CRS URI in the format CityJSON uses."""
        return f"https://www.opengis.net/def/crs/EPSG/0/{self.srid}"


@dataclass(frozen=True)
class PathTemplates:
    """Templates for the per-building paths in job records. Nothing is written to these paths."""

    path: str = "/tmp"
    las_path: str = "{path}/features/{bid}/crop/{bid}_{pc_name}.las"
    config_path: str = "{path}/features/{bid}/config{pc_name}.toml"
    feature_path: str = "/data/output/features/{bid}.city.jsonl"


@dataclass(frozen=True)
class Settings:
    """Building modelling settings. ``overrides`` holds parameter overrides per survey kind."""

    columns: FootprintColumns = FootprintColumns()
    parameters: ModelParameters = ModelParameters()
    overrides: Mapping[str, Mapping[str, Any]] = field(
        default_factory=lambda: {"dim": {"data_term": 6.0}}
    )
    grid: Grid = Grid()
    templates: PathTemplates = PathTemplates()

    def parameters_for(self, kind: str) -> ModelParameters:
        """Return the base parameters with the overrides for the given survey kind applied."""
        return replace(self.parameters, **self.overrides.get(kind, {}))
