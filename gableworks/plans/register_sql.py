"""DuckDB SQL equivalents of the register jobs, run on the input tables to cross-check their results."""

VALIDATED_FOOTPRINT_CTES = """
rings AS (
    SELECT fid, unnest(geom) AS ring, generate_subscripts(geom, 1) AS ring_no FROM footprints
),
corners AS (
    SELECT fid, ring_no, place, size,
        TRY_CAST(round(round(p.x * 1000, 4)) AS BIGINT)::HUGEINT AS x,
        TRY_CAST(round(round(p.y * 1000, 4)) AS BIGINT)::HUGEINT AS y
    FROM (
        SELECT fid, ring_no, unnest(ring) AS p, generate_subscripts(ring, 1) AS place, len(ring) AS size
        FROM rings
    )
),
edges AS MATERIALIZED (
    SELECT p.fid, p.ring_no, p.x, p.y, q.x - p.x AS dx, q.y - p.y AS dy
    FROM corners p
    JOIN corners q ON p.fid = q.fid AND p.ring_no = q.ring_no AND q.place = p.place % p.size + 1
),
tangled AS (
    SELECT DISTINCT fid
    FROM edges e JOIN edges f USING (fid)
    WHERE sign(e.dx * (f.y - e.y) - e.dy * (f.x - e.x))
            * sign(e.dx * (f.y + f.dy - e.y) - e.dy * (f.x + f.dx - e.x)) < 0
        AND sign(f.dx * (e.y - f.y) - f.dy * (e.x - f.x))
            * sign(f.dx * (e.y + e.dy - f.y) - f.dy * (e.x + e.dx - f.x)) < 0
),
shapes AS (
    SELECT fid, count(*) FILTER (WHERE whole AND twice > 0) AS sound_rings,
        sum(if(ring_no = 1, twice, -twice))::DOUBLE / 2e6 AS area,
        min(west)::BIGINT AS min_x_mm, min(south)::BIGINT AS min_y_mm,
        max(east)::BIGINT AS max_x_mm, max(north)::BIGINT AS max_y_mm
    FROM (
        SELECT fid, ring_no, abs(sum(x * dy - y * dx)) AS twice, count(x + y) = count(*) AS whole,
            min(x) AS west, min(y) AS south, max(x) AS east, max(y) AS north
        FROM edges GROUP BY fid, ring_no
    )
    GROUP BY fid
),
judged AS MATERIALIZED (
    SELECT *, identificatie AS bid, oorspronkelijkbouwjaar AS built_year,
        CASE
            WHEN coalesce(trim(identificatie, ' '), '') = '' THEN 'no_id'
            WHEN row_number() OVER (
                PARTITION BY identificatie ORDER BY voorkomenidentificatie DESC NULLS LAST, fid DESC
            ) > 1 THEN 'superseded'
            WHEN sound_rings = len(geom) AND area > 0 AND fid NOT IN (SELECT fid FROM tangled)
                AND greatest(max_x_mm - min_x_mm, max_y_mm - min_y_mm) <= 2000000 THEN 'ok'
            ELSE 'bad_geometry'
        END AS verdict
    FROM footprints LEFT JOIN shapes USING (fid)
),
buildings AS (SELECT * FROM judged WHERE verdict = 'ok')"""

FOOTPRINT_VERDICTS = f"""
WITH {VALIDATED_FOOTPRINT_CTES}
SELECT fid, bid, verdict, if(verdict = 'ok', area, NULL) AS area,
    coalesce(kas_warenhuis, false) AS low_lod, built_year
FROM judged"""

BUILDING_TILES = f"""
WITH {VALIDATED_FOOTPRINT_CTES}
SELECT bid,
    floor((min_x_mm + max_x_mm) / 2500000)::BIGINT AS tile_x,
    floor((min_y_mm + max_y_mm) / 2500000)::BIGINT AS tile_y,
    min_x_mm, min_y_mm, max_x_mm, max_y_mm,
    min_x_mm < tile_x * 1250000 OR max_x_mm > (tile_x + 1) * 1250000
        OR min_y_mm < tile_y * 1250000 OR max_y_mm > (tile_y + 1) * 1250000 AS crosses_edge
FROM buildings"""
