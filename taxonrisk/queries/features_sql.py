"""DuckDB SQL for the steps of the feature build. The other SQL modules build on these."""


def strip_sql(expr: str) -> str:
    whitespace = r"[\p{Z}\t-\r\x1c-\x1f\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def name_key_sql(expr: str) -> str:
    return f"lower({strip_sql(expr)})"


def parse_number_sql(expr: str) -> str:
    pattern = r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf) *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def _parse_flag_sql(expr: str) -> str:
    return (
        f"CASE WHEN {name_key_sql(expr)} IN ('true', '1', 'yes', 'y') THEN 1 ELSE 0 END"
    )


def _fill_zero_sql(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR isnan({column}::DOUBLE) THEN 0 ELSE {column} END"


def _log_size_sql(column: str) -> str:
    return f"ln(1 + greatest({_fill_zero_sql(column)}, 0)) AS log_{column}"


def _mode_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM records AS r
        WHERE r.scientific_name_clean = totals.scientific_name_clean AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
    )"""


UNION_RANGE_SOURCES = f"""
SELECT source_file, sci_name AS scientific_name, {name_key_sql("sci_name")} AS scientific_name_clean,
       category, class AS class_name, order_ AS order_name, family AS family_name,
       genus AS genus_name, presence, origin, seasonal, legend,
       {_parse_flag_sql("marine")} AS marine,
       {_parse_flag_sql("terrestria")} AS terrestria,
       {_parse_flag_sql("freshwater")} AS freshwater,
       {parse_number_sql("shape_area")} AS range_area,
       {parse_number_sql("shape_leng")} AS range_length,
       {parse_number_sql("yrcompiled")} AS yrcompiled
FROM (
    SELECT * FROM range_records
    UNION ALL BY NAME
    SELECT 'basin_ranges' AS source_file, scientific_name AS sci_name, category, family, genus,
           presence, origin, seasonal, legend, marine, freshwater, shape_length AS shape_leng,
           yrcompiled
    FROM basin_ranges
)
"""

RANGE_ROLLUP = f"""
WITH records AS ({UNION_RANGE_SOURCES}),
totals AS (
    SELECT scientific_name_clean,
           coalesce(sum(range_area), 0) AS range_area,
           coalesce(sum(range_length), 0) AS range_length,
           count(*) AS num_spatial_records,
           max(marine) AS has_marine, max(terrestria) AS has_terrestrial,
           max(freshwater) AS has_freshwater, max(yrcompiled) AS yrcompiled
    FROM records WHERE scientific_name_clean IS NOT NULL GROUP BY 1
)
SELECT scientific_name_clean,
       {_mode_sql("scientific_name")} AS scientific_name_spatial,
       {_mode_sql("category")} AS category_spatial,
       {_mode_sql("class_name")} AS class_spatial,
       {_mode_sql("order_name")} AS order_spatial,
       {_mode_sql("family_name")} AS family_spatial,
       {_mode_sql("genus_name")} AS genus_spatial,
       {_mode_sql("legend")} AS legend,
       * EXCLUDE (scientific_name_clean)
FROM totals
"""

VALID_OCCURRENCES = f"""
SELECT occurrence_id, {name_key_sql("species")} AS scientific_name_clean,
       {parse_number_sql("decimallatitude")} AS latitude, {parse_number_sql("decimallongitude")} AS longitude,
       countrycode
FROM occurrences
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

OCCURRENCE_ROLLUP = f"""
SELECT scientific_name_clean, count(*) AS gbif_occurrence_count,
       count(DISTINCT countrycode) AS gbif_country_count,
       min(latitude) AS lat_min, max(latitude) AS lat_max,
       min(longitude) AS lon_min, max(longitude) AS lon_max,
       lat_max - lat_min AS gbif_lat_range, lon_max - lon_min AS gbif_lon_range,
       gbif_lat_range * gbif_lon_range AS gbif_geo_spread
FROM ({VALID_OCCURRENCES})
WHERE scientific_name_clean IS NOT NULL
GROUP BY 1
"""


def _enrich_catalogue_sql(range_rollup: str) -> str:
    return f"""
    SELECT *, coalesce(category, category_spatial) AS category_final,
           coalesce(class_name, class_spatial) AS class_final,
           coalesce(order_name, order_spatial) AS order_final,
           coalesce(family_name, family_spatial) AS family_final,
           coalesce(genus_name, genus_spatial) AS genus_final
    FROM (SELECT *, {name_key_sql("scientific_name")} AS scientific_name_clean FROM species_catalogue)
    LEFT JOIN ({range_rollup}) USING (scientific_name_clean)
    """


def _feature_table_sql(range_rollup: str) -> str:
    zero_fill_columns = """
        range_area range_length num_spatial_records has_marine has_terrestrial has_freshwater
        yrcompiled
    """.split()
    return f"""
    SELECT m.* REPLACE ({", ".join(f"{_fill_zero_sql(name)} AS {name}" for name in zero_fill_columns)}),
           (category_final IN ('VU', 'EN', 'CR'))::INT AS threatened,
           {_log_size_sql("range_area")}, {_log_size_sql("range_length")}, {_log_size_sql("num_spatial_records")},
           coalesce(gbif_occurrence_count, 0) AS gbif_occurrence_count,
           coalesce(gbif_country_count, 0) AS gbif_country_count,
           lat_min, lat_max, lon_min, lon_max, gbif_lat_range, gbif_lon_range,
           {_fill_zero_sql("gbif_geo_spread")} AS gbif_geo_spread,
           {_log_size_sql("gbif_occurrence_count")}, {_log_size_sql("gbif_country_count")}, {_log_size_sql("gbif_geo_spread")}
    FROM ({_enrich_catalogue_sql(range_rollup)}) AS m
    LEFT JOIN ({OCCURRENCE_ROLLUP}) USING (scientific_name_clean)
    WHERE category_final IN ('LC', 'NT', 'VU', 'EN', 'CR')
    """


BACKFILL_ATTRIBUTES = f"""
SELECT row_id, num_spatial_records IS NOT NULL AS has_range,
       category_final, class_final, order_final, family_final, genus_final,
       (list_count([category_final, class_final, order_final, family_final, genus_final])
        - list_count([category, class_name, order_name, family_name, genus_name]))::INT AS n_filled,
       coalesce(category <> category_spatial, false) AS category_conflict,
       CASE WHEN category_final IN ('LC', 'NT', 'VU', 'EN', 'CR') THEN 'modelled'
            WHEN category_final = 'DD' THEN 'data_deficient' ELSE 'dropped' END AS disposition
FROM ({_enrich_catalogue_sql(RANGE_ROLLUP)})
"""

FEATURE_TABLE = _feature_table_sql(RANGE_ROLLUP)

WITH_FEATURES = f"WITH features AS ({FEATURE_TABLE})"

_TAXON_COLUMNS = "class_final, order_final, family_final, genus_final"
_RANGE_NUMERIC_COLUMNS = """
    threatened, range_area, range_length, num_spatial_records, has_marine, has_terrestrial,
    has_freshwater, yrcompiled, log_range_area, log_range_length, log_num_spatial_records
"""
_SIGHTING_NUMERIC_COLUMNS = """
    gbif_occurrence_count, gbif_country_count, gbif_geo_spread,
    log_gbif_occurrence_count, log_gbif_country_count, log_gbif_geo_spread
"""

FEATURE_TABLE_WITHOUT_OCCURRENCES = f"""
SELECT row_id, scientific_name, scientific_name_clean, category_final, {_TAXON_COLUMNS}, {_RANGE_NUMERIC_COLUMNS}
FROM ({FEATURE_TABLE})
"""

FEATURE_TABLE_WITHOUT_RANGES = f"""
SELECT row_id, scientific_name, scientific_name_clean, category_final, {_TAXON_COLUMNS}, {_RANGE_NUMERIC_COLUMNS},
       {_SIGHTING_NUMERIC_COLUMNS}
FROM ({_feature_table_sql(f"SELECT * FROM ({RANGE_ROLLUP}) WHERE false")})
"""


def _nullify_na_tokens_sql(expr: str) -> str:
    return f"""
    CASE WHEN {expr} NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN {expr} END
    """


FEATURE_TABLE_EXPORT = f"""
SELECT row_id, {_nullify_na_tokens_sql("scientific_name")} AS scientific_name,
       {_nullify_na_tokens_sql("main_common_name")} AS main_common_name, category_final,
       coalesce({_nullify_na_tokens_sql("class_final")}, 'Unknown') AS class_final,
       coalesce({_nullify_na_tokens_sql("order_final")}, 'Unknown') AS order_final,
       coalesce({_nullify_na_tokens_sql("family_final")}, 'Unknown') AS family_final,
       coalesce({_nullify_na_tokens_sql("genus_final")}, 'Unknown') AS genus_final,
       {_RANGE_NUMERIC_COLUMNS}, {_SIGHTING_NUMERIC_COLUMNS}
FROM ({FEATURE_TABLE})
"""
