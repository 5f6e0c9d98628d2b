"""DuckDB reference queries over the input tables, used to cross-check the results of the point cloud jobs."""

from gableworks.plans.register_sql import VALIDATED_FOOTPRINT_CTES

_RAY_CROSSES_EDGE = """(e.y <= y_mm) != (e.y + e.dy <= y_mm)
    AND (e.dx * (y_mm - e.y) - e.dy * (x_mm - e.x)) * sign(e.dy) > 0"""

_MEASUREMENT_CTES = f"""
WITH {VALIDATED_FOOTPRINT_CTES},
near AS MATERIALIZED (
    SELECT b.fid, b.bid, p.*
    FROM cloud_points p
    JOIN buildings b ON x_mm >= min_x_mm - 2000 AND x_mm < max_x_mm + 2000
        AND y_mm >= min_y_mm - 2000 AND y_mm < max_y_mm + 2000
    WHERE source_name IN (SELECT source_name FROM cloud_sources)
),
crops AS MATERIALIZED (
    SELECT * FROM near JOIN (
        SELECT fid, x_mm, y_mm, count(*) FILTER (WHERE {_RAY_CROSSES_EDGE}) % 2 = 1 AS inside
        FROM (SELECT DISTINCT fid, x_mm, y_mm FROM near) JOIN edges e USING (fid)
        GROUP BY fid, x_mm, y_mm
    ) USING (fid, x_mm, y_mm)
),
footprint_cells AS (
    SELECT bid, cx, cy
    FROM (
        SELECT *, cx * 500 + 250 AS x_mm, cy * 500 + 250 AS y_mm
        FROM (
            SELECT fid, bid, cx, unnest(range(min_y_mm // 500 - 1, max_y_mm // 500 + 1)) AS cy
            FROM (SELECT *, unnest(range(min_x_mm // 500 - 1, max_x_mm // 500 + 1)) AS cx FROM buildings)
        )
    ) JOIN edges e USING (fid)
    WHERE {_RAY_CROSSES_EDGE}
    GROUP BY bid, cx, cy HAVING count(*) % 2 = 1
),
rasters AS (
    SELECT r.*, f.bid IS NOT NULL AS in_footprint
    FROM (
        SELECT bid, source_name, floor(x_mm / 500)::BIGINT AS cx, floor(y_mm / 500)::BIGINT AS cy,
            count(*) AS n_points, min(z_mm) AS z_min_mm, max(z_mm) AS z_max_mm
        FROM crops GROUP BY ALL
    ) r LEFT JOIN footprint_cells f USING (bid, cx, cy)
),
tallies AS (
    SELECT bid, source_name, n_inside, coalesce(s.survey_year, by_gps, by_file)::INT AS survey_year,
        CASE WHEN s.survey_year IS NOT NULL THEN 'configured' WHEN by_gps IS NOT NULL THEN 'gps'
            WHEN by_file IS NOT NULL THEN 'file' ELSE 'unknown' END AS basis
    FROM (
        SELECT bid, source_name, count(*) FILTER (WHERE inside) AS n_inside,
            year(make_timestamp(1000000 * (1315964800 + floor(max(gps_time)
                FILTER (WHERE abs(gps_time) < 2e9 AND gps_time NOT BETWEEN 0 AND 604800)
            )::BIGINT))) AS by_gps,
            max(file_year) FILTER (WHERE file_year > 0) AS by_file
        FROM crops GROUP BY bid, source_name
    ) JOIN cloud_sources s USING (source_name)
),
coverage AS (
    SELECT bid, source_name, area, built_year, survey_year, coalesce(t.n_inside, 0) AS n_inside,
        coalesce(cells, 0) AS n_cells, coalesce(cells, 0) - coalesce(filled, 0) AS n_empty,
        if(n_cells > 0, n_empty / n_cells, if(t.n_inside > 0, 0, 1)) AS fraction
    FROM (
        SELECT bid, area, built_year, unnest((SELECT list(source_name) FROM cloud_sources)) AS source_name
        FROM buildings
    )
    LEFT JOIN tallies t USING (bid, source_name)
    LEFT JOIN (SELECT bid, count(*) AS cells FROM footprint_cells GROUP BY bid) USING (bid)
    LEFT JOIN (
        SELECT bid, source_name, count(*) AS filled FROM rasters WHERE in_footprint GROUP BY bid, source_name
    ) USING (bid, source_name)
),
changes AS (
    SELECT bid, source_a, source_b, count(gap) AS n_shared, count(*) FILTER (WHERE gap > 1000) AS n_changed,
        if(n_shared > 0, 2 * n_changed >= n_shared, NULL) AS changed
    FROM (
        SELECT bid, a.source_name AS source_a, b.source_name AS source_b
        FROM tallies a JOIN tallies b USING (bid)
        WHERE a.source_name < b.source_name AND a.n_inside > 0 AND b.n_inside > 0
    ) LEFT JOIN (
        SELECT bid, a.source_name AS source_a, b.source_name AS source_b, abs(a.z_max_mm - b.z_max_mm) AS gap
        FROM rasters a JOIN rasters b USING (bid, cx, cy) WHERE a.in_footprint
    ) USING (bid, source_a, source_b)
    GROUP BY bid, source_a, source_b
)"""

CROPPED_POINTS = f"""{_MEASUREMENT_CTES}
SELECT bid, source_name, x_mm, y_mm, z_mm, classification, inside FROM crops"""

POINT_RASTERS = f"{_MEASUREMENT_CTES} SELECT * FROM rasters"

POINT_DENSITIES = f"""{_MEASUREMENT_CTES}
SELECT bid, source_name, n_inside, area, n_inside / area AS density FROM coverage"""

NODATA_FRACTIONS = f"{_MEASUREMENT_CTES} SELECT bid, source_name, n_cells, n_empty, fraction FROM coverage"

ACQUISITION_YEARS = (
    f"{_MEASUREMENT_CTES} SELECT bid, source_name, survey_year, basis FROM tallies"
)

SURVEY_CHANGES = f"{_MEASUREMENT_CTES} SELECT * FROM changes"

GROUND_LEVELS = f"""{_MEASUREMENT_CTES}
SELECT bid, source_name, n_ground, coalesce(heights[(n_ground * 5 + 99) // 100], lowest) AS ground_mm
FROM (
    SELECT bid, source_name, count(*) FILTER (WHERE classification = 2) AS n_ground, min(z_mm) AS lowest,
        list(z_mm ORDER BY z_mm) FILTER (WHERE classification = 2) AS heights
    FROM crops GROUP BY bid, source_name
)"""

CHOSEN_SURVEYS = f"""{_MEASUREMENT_CTES},
eligible AS (
    SELECT c.*, quality, coalesce(select_only_for_date, false) AS date_only
    FROM coverage c JOIN cloud_sources USING (source_name)
    WHERE n_inside > 0 AND coalesce(c.survey_year >= built_year, true)
),
picks AS (
    SELECT * FROM eligible WHERE NOT date_only
    QUALIFY row_number() OVER (
        PARTITION BY bid
        ORDER BY fraction > 0.1, if(fraction > 0.1, fraction, quality),
            survey_year DESC NULLS LAST, source_name
    ) = 1
),
choices AS (
    SELECT * FROM (
        SELECT e.*, 1 AS precedence, 'newer_changed' AS reason
        FROM eligible e JOIN picks p USING (bid) JOIN changes USING (bid)
        WHERE e.survey_year > p.survey_year AND changed
            AND source_a = least(e.source_name, p.source_name)
            AND source_b = greatest(e.source_name, p.source_name)
        UNION ALL SELECT *, 2, if(fraction > 0.1, 'best_coverage', 'preferred') FROM picks
        UNION ALL SELECT *, 3, 'date_only' FROM eligible
    )
    QUALIFY row_number() OVER (
        PARTITION BY bid ORDER BY precedence, survey_year DESC NULLS LAST, source_name
    ) = 1
)
SELECT bid, source_name, survey_year, fraction, coalesce(reason, 'no_source') AS reason
FROM buildings LEFT JOIN choices USING (bid)"""

HEIGHT_OFFSETS = """
WITH levels AS (
    SELECT source_name, floor(x_mm / 2000) AS cx, floor(y_mm / 2000) AS cy, min(z_mm) AS z_mm
    FROM cloud_points
    WHERE classification = 2 AND source_name IN (SELECT source_name FROM cloud_sources)
    GROUP BY ALL
)
SELECT * EXCLUDE (gaps),
    gaps[(n_cells * 5 + 99) // 100] AS p05_mm,
    gaps[(n_cells * 50 + 99) // 100] AS p50_mm,
    gaps[(n_cells * 95 + 99) // 100] AS p95_mm
FROM (
    SELECT floor(cx / 625)::BIGINT AS tile_x, floor(cy / 625)::BIGINT AS tile_y,
        a.source_name AS source_a, b.source_name AS source_b,
        count(*) AS n_cells, list_sort(list(b.z_mm - a.z_mm)) AS gaps
    FROM levels a JOIN levels b USING (cx, cy)
    WHERE a.source_name < b.source_name
    GROUP BY ALL
)"""
