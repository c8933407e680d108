"""DuckDB SQL for the data quality queries."""

from taxonrisk.queries.features_sql import (
    BACKFILL_ATTRIBUTES,
    OCCURRENCE_ROLLUP,
    RANGE_ROLLUP,
    UNION_RANGE_SOURCES,
    VALID_OCCURRENCES,
    WITH_FEATURES,
    name_key_sql,
    parse_number_sql,
)

STAGE_COVERAGE = f"""
{WITH_FEATURES}
SELECT (SELECT count(*) FROM species_catalogue) AS catalogue_rows,
       (SELECT count(*) FROM ({UNION_RANGE_SOURCES})) AS range_rows,
       (SELECT count(*) FROM ({RANGE_ROLLUP})) AS range_species,
       (SELECT count(*) FROM occurrences) AS occurrence_rows,
       (SELECT count(*) FROM ({VALID_OCCURRENCES})) AS located_rows,
       (SELECT count(*) FROM ({OCCURRENCE_ROLLUP})) AS occurrence_species,
       (SELECT count(*) FROM ({BACKFILL_ATTRIBUTES}) WHERE disposition <> 'dropped')
           AS assessed_rows,
       count(*) AS feature_rows,
       count(*) FILTER (gbif_occurrence_count > 0) AS rows_with_sightings,
       avg(threatened) AS threatened_rate
FROM features
"""

UNMATCHED_NAMES = f"""
SELECT scientific_name_clean,
       count(*) FILTER (is_range) AS n_range_rows,
       count(*) FILTER (NOT is_range) AS n_occurrence_rows
FROM (
    SELECT scientific_name_clean, true AS is_range FROM ({UNION_RANGE_SOURCES})
    UNION ALL
    SELECT {name_key_sql("species")}, false FROM occurrences
)
ANTI JOIN species_catalogue ON scientific_name_clean = {name_key_sql("scientific_name")}
WHERE scientific_name_clean IS NOT NULL
GROUP BY 1
"""

# DuckDB computes edit distance in bytes, so each non-ASCII character is first mapped to an
# uppercase letter or control character. Neither occurs in a key, and each pair needs only a few.
NAME_RECONCILIATION = rf"""
WITH unmatched AS ({UNMATCHED_NAMES}),
candidates AS (
    SELECT {name_key_sql("scientific_name")} AS candidate, min(row_id) AS row_id
    FROM species_catalogue GROUP BY 1
),
pairs AS MATERIALIZED (
    SELECT scientific_name_clean, candidate, row_id,
           regexp_replace(scientific_name_clean || candidate, '[\x00-\x7F]', '', 'g') AS wide
    FROM unmatched, candidates
    WHERE '' NOT IN (scientific_name_clean, candidate)
      AND abs(length(scientific_name_clean) - length(candidate)) <= 2
      AND levenshtein(scientific_name_clean, candidate) <= 8
),
nearest AS (
    SELECT *, array_to_string([chr(i::INT) FOR i IN range(65, 91) || range(14, 28)], '') AS narrow,
           levenshtein(translate(scientific_name_clean, wide, narrow),
                       translate(candidate, wide, narrow))::INT AS distance
    FROM pairs QUALIFY distance = least(min(distance) OVER (PARTITION BY scientific_name_clean), 2)
)
SELECT unmatched.*, min(distance) AS distance, count(candidate) AS n_nearest,
       min(candidate) AS suggested_name, arg_min(row_id, candidate) AS suggested_row_id,
       ['none', 'unique', 'ambiguous'][least(count(candidate), 2) + 1] AS verdict
FROM unmatched LEFT JOIN nearest USING (scientific_name_clean) GROUP BY ALL
"""

REPEATED_CATALOGUE_NAMES = f"""
{WITH_FEATURES}
SELECT scientific_name_clean, count(*) AS n_rows, count(DISTINCT scientific_name) AS n_spellings,
       count(DISTINCT category_final) AS n_categories, min(row_id) AS first_row_id,
       count(DISTINCT threatened) = 2 AS label_conflict
FROM features
WHERE scientific_name_clean IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

RANGE_ATTRIBUTE_CONFLICTS = f"""
WITH votes AS (
    SELECT scientific_name_clean, attribute, choice, count(*) AS n,
           rank() OVER (PARTITION BY scientific_name_clean, attribute ORDER BY n DESC) AS place
    FROM ({UNION_RANGE_SOURCES})
    UNPIVOT (choice FOR attribute IN (category, class_name, order_name, family_name, genus_name))
    WHERE scientific_name_clean IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT scientific_name_clean, attribute, count(*) AS n_values, sum(n)::BIGINT AS n_records,
       min(choice) FILTER (place = 1) AS chosen_value, max(n) AS n_chosen,
       count(*) FILTER (place = 1) > 1 AS tied
FROM votes
GROUP BY 1, 2 HAVING count(*) > 1
"""


def _numeric_audit_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS source_table, '{column}' AS source_column,
           count(*) FILTER (written IS NULL) AS n_null, count(parsed) AS n_parsed,
           count(written) FILTER (parsed IS NULL) AS n_unparsable,
           min(parsed) AS min_value, max(parsed) AS max_value
    FROM (SELECT {column} AS written, {parse_number_sql(column)} AS parsed FROM {table})
    """


NUMERIC_TEXT_AUDIT = " UNION ALL ".join(
    [
        _numeric_audit_sql("range_records", "shape_area"),
        _numeric_audit_sql("range_records", "shape_leng"),
        _numeric_audit_sql("range_records", "yrcompiled"),
        _numeric_audit_sql("basin_ranges", "shape_length"),
        _numeric_audit_sql("basin_ranges", "yrcompiled"),
        _numeric_audit_sql("occurrences", "decimallatitude"),
        _numeric_audit_sql("occurrences", "decimallongitude"),
    ]
)

COVERAGE_BY_CLASS = f"""
{WITH_FEATURES}
SELECT coalesce(class_final, 'Unknown') AS class_final, count(*) AS n_rows,
       count(*) FILTER (num_spatial_records > 0) AS n_with_range_records,
       count(*) FILTER (range_area > 0) AS n_mapped,
       count(*) FILTER (gbif_occurrence_count > 0) AS n_with_sightings,
       count(*) FILTER (num_spatial_records = 0 AND gbif_occurrence_count = 0) AS n_without_data,
       avg(threatened) FILTER (range_area > 0) AS mapped_threatened_rate,
       avg(threatened) FILTER (range_area <= 0) AS unmapped_threatened_rate
FROM features
GROUP BY 1
"""

SIGHTING_POSITION_AUDIT = f"""
WITH checked AS (
    SELECT *, NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) AS outside,
           latitude = 0 AND longitude = 0 AS origin
    FROM ({VALID_OCCURRENCES})
),
faults AS (
    SELECT scientific_name_clean, count(*) FILTER (outside) AS n_out_of_bounds,
           count(*) FILTER (origin) AS n_at_origin
    FROM checked GROUP BY 1
),
boxes AS (
    SELECT scientific_name_clean, max(latitude) - min(latitude) AS height,
           max(longitude) - min(longitude) AS width, max(east) - min(east) AS width_across
    FROM (SELECT *, longitude + 360 * (longitude < 0)::INT AS east FROM checked)
    WHERE NOT outside AND NOT origin GROUP BY 1
)
SELECT scientific_name_clean, gbif_occurrence_count AS n_sightings, n_out_of_bounds, n_at_origin,
       coalesce(width_across <= width - 1, false) AS straddles_antimeridian, gbif_geo_spread,
       coalesce(height * if(straddles_antimeridian, width_across, width), 0) AS plausible_spread
FROM ({OCCURRENCE_ROLLUP}) JOIN faults USING (scientific_name_clean)
LEFT JOIN boxes USING (scientific_name_clean)
WHERE n_out_of_bounds > 0 OR n_at_origin > 0 OR straddles_antimeridian
"""

RESENT_SIGHTINGS = f"""
SELECT scientific_name_clean, count(*) AS n_sightings, count(DISTINCT occurrence_id) AS n_distinct
FROM ({VALID_OCCURRENCES}) WHERE scientific_name_clean IS NOT NULL
GROUP BY 1 HAVING n_sightings > n_distinct
"""
