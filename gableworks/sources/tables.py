"""Input tables and their declared schemas. Each is stored as ``<table>.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gableworks.settings import Survey

RINGS_TYPE = "array<array<struct<x: double, y: double>>>"

# Attributes that the building register stores for each version of a building.
REGISTER_ATTRIBUTES = {
    "identificatie": "string",
    "oorspronkelijkbouwjaar": "int",
    "status": "string",
    "geconstateerd": "boolean",
    "documentdatum": "date",
    "documentnummer": "string",
    "voorkomenidentificatie": "int",
    "begingeldigheid": "date",
    "eindgeldigheid": "date",
    "tijdstipregistratie": "timestamp",
    "eindregistratie": "timestamp",
    "tijdstipregistratielv": "timestamp",
    "tijdstipeindregistratielv": "timestamp",
    "tijdstipinactief": "timestamp",
    "tijdstipinactieflv": "timestamp",
    "tijdstipnietbaglv": "timestamp",
}

SCHEMAS = {
    "cloud_sources": """source_name string, survey_year int, quality int, force_low_lod boolean,
        select_only_for_date boolean, folders string""",
    "cloud_points": """file_id bigint, source_name string, x_mm bigint, y_mm bigint, z_mm bigint,
        classification smallint, intensity int, return_number smallint,
        number_of_returns smallint, gps_time double, file_year int, delivered_at timestamp""",
    "las_uploads": "upload_id bigint, file_path string, received_at timestamp, file_bytes binary",
    "footprints": f"fid bigint, geom {RINGS_TYPE}, kas_warenhuis boolean, "
    + ", ".join(
        f"{name} {data_type}" for name, data_type in REGISTER_ATTRIBUTES.items()
    ),
    "ortho_chips": """chip_id bigint, identificatie string, west double, north double,
        pixel_size double, n_cols int, n_rows int, pixels binary""",
    "roof_parts": f"""roof_id bigint, identificatie string, part_no int, ground_z double,
        geom {RINGS_TYPE}, plane struct<a: double, b: double, c: double, d: double>, n_points int""",
    "roof_segments": """segment_id bigint, identificatie string, found_in string,
        x1 double, y1 double, x2 double, y2 double""",
    "model_runs": "run_id bigint, started_at timestamp, header_json string, manifest_text string",
    "model_features": """file_no bigint, run_id bigint, file_path string, written_at timestamp,
        feature_json string""",
    "city_tiles": "tile_id bigint, file_path string, tile_json string",
    "city_objects": """object_id string, object_type string, parent_id string,
        attributes_json string, geometry_json string, geombuilding string""",
    "tree_instances": """tree_id bigint, x double, y double, z double, model_uri string,
        size_factor double, rotation double, tags_json string""",
}

MAX_SURVEYS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the building register with an inferred schema, since its column mapping is configurable."""
    return spark.read.parquet(f"{data_dir}/footprints.parquet")


def read_surveys(spark: SparkSession, data_dir: str) -> list[Survey]:
    """Collect the survey configuration, sorted by name. Raise if there are more than ``MAX_SURVEYS`` surveys."""
    rows = read_table(spark, data_dir, "cloud_sources").take(MAX_SURVEYS + 1)
    if len(rows) > MAX_SURVEYS:
        raise ValueError(f"more than {MAX_SURVEYS} surveys are configured")
    return [
        Survey(
            name=row.source_name,
            quality=row.quality,
            year=row.survey_year,
            force_low_lod=bool(row.force_low_lod),
            select_only_for_date=bool(row.select_only_for_date),
            folders=row.folders,
        )
        for row in sorted(rows, key=lambda row: row.source_name)
    ]
