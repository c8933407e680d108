"""DuckDB SQL for the name searches, using a brute-force comparison of requests and species."""

from taxonrisk.queries.features_sql import WITH_FEATURES, name_key_sql, strip_sql
from taxonrisk.queries.learning_sql import INPUT_COLUMNS
from taxonrisk.queries.reports_sql import CATEGORIES

_WITH_SEARCH_NAMES = f"""
{WITH_FEATURES},
named AS MATERIALIZED (
    SELECT *, lower(scientific_name) AS scientific, lower(main_common_name) AS common,
           CASE WHEN coalesce({strip_sql("main_common_name")}, '') = '' THEN scientific_name
                WHEN scientific_name IS NULL THEN main_common_name
                ELSE scientific_name || ' — ' || main_common_name END AS display_name
    FROM features
)
"""

SEARCH_NAMES = f"""
{_WITH_SEARCH_NAMES}
SELECT row_id, scientific_name, main_common_name, display_name, category_final
FROM named WHERE contains(scientific, 'turtle') OR contains(common, 'turtle')
"""

SEARCH_FIRST_MATCHES = f"""
{_WITH_SEARCH_NAMES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY row_id)::INT AS hit_no,
       row_id, display_name
FROM (SELECT request_id, {name_key_sql("query_text")} AS sought FROM search_requests WHERE sought <> '')
JOIN named ON contains(scientific, sought) OR contains(common, sought)
QUALIFY hit_no <= 30
"""

SPECIES_LOOKUP = f"""
{_WITH_SEARCH_NAMES}
SELECT display_name AS chosen_label, row_id, category_label,
       CASE WHEN range_area > 0 THEN format('{{:,}}', round_even(range_area, 0)::BIGINT)
            ELSE 'No mapped value' END AS range_text,
       {INPUT_COLUMNS}
FROM named JOIN {CATEGORIES} USING (category_final)
WHERE display_name IN (SELECT chosen_label FROM search_requests)
QUALIFY row_number() OVER (PARTITION BY display_name ORDER BY row_id) = 1
"""
