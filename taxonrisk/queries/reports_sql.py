"""DuckDB SQL for the overview, taxonomy and range size reports."""

from taxonrisk.queries.features_sql import VALID_OCCURRENCES, WITH_FEATURES, strip_sql

CATEGORIES = """(
    VALUES ('LC', 1, 'LC — Least Concern'), ('NT', 2, 'NT — Near Threatened'),
           ('VU', 3, 'VU — Vulnerable'), ('EN', 4, 'EN — Endangered'),
           ('CR', 5, 'CR — Critically Endangered')
) AS categories(category_final, ordinal, category_label)"""

OVERVIEW_KPIS = f"""
{WITH_FEATURES}
SELECT count(DISTINCT scientific_name) AS n_species,
       count(*) FILTER (threatened = 1) AS n_threatened,
       avg(threatened) AS threatened_rate,
       count(DISTINCT coalesce(class_final, 'Unknown')) AS n_classes,
       count(*) FILTER (range_area > 0) AS n_with_range,
       format('{{:,}}', n_species) AS species_text,
       format('{{:,}}', n_threatened) AS threatened_text,
       printf('%.1f%%', 100 * threatened_rate) AS rate_text
FROM features
"""

CATEGORY_DISTRIBUTION = f"""
{WITH_FEATURES}
SELECT category_final, ordinal, category_label, count(row_id) AS n_species
FROM {CATEGORIES} LEFT JOIN features USING (category_final)
GROUP BY ALL
"""

VALUE_COUNTS = f"""
{WITH_FEATURES}
SELECT column_name, column_value, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, column_value)::INT AS rank
FROM (
    SELECT 'category_final' AS column_name, category_final AS column_value FROM features
    UNION ALL
    SELECT 'threatened', threatened::VARCHAR FROM features
)
GROUP BY 1, 2
"""

STATUS_BY_TOP_CLASS = f"""
{WITH_FEATURES}
SELECT row_number() OVER (ORDER BY count(*) DESC, class_final)::INT AS rank,
       class_final, count(*) AS n_rows,
       avg((category_final = 'LC')::INT) AS share_lc, avg((category_final = 'NT')::INT) AS share_nt,
       avg((category_final = 'VU')::INT) AS share_vu, avg((category_final = 'EN')::INT) AS share_en,
       avg((category_final = 'CR')::INT) AS share_cr
FROM features WHERE class_final IS NOT NULL
GROUP BY class_final QUALIFY rank <= 10
"""

_UNPIVOTED_TAXA = """(
    SELECT unnest(['class', 'order', 'family', 'genus']) AS taxon_level,
           unnest([class_final, order_final, family_final, genus_final]) AS taxon,
           scientific_name, category_final, threatened
    FROM features
)"""

GROUP_THREAT_RATES = f"""
{WITH_FEATURES}
SELECT taxon_level, taxon, count(scientific_name) AS n_species, count(*) AS n_rows,
       sum(threatened)::BIGINT AS n_threatened, n_threatened / n_rows AS threatened_rate
FROM {_UNPIVOTED_TAXA} WHERE taxon IS NOT NULL
GROUP BY 1, 2
"""

TOP_THREATENED_ORDERS = f"""
SELECT row_number() OVER (ORDER BY threatened_rate DESC, taxon)::INT AS rank,
       taxon AS order_final, n_species, threatened_rate
FROM ({GROUP_THREAT_RATES})
WHERE taxon_level = 'order' AND n_species >= 50
QUALIFY rank <= 15
"""

_RANKED_GROUPS = f"""(
    SELECT *, 100 * threatened_rate AS threatened_pct FROM ({GROUP_THREAT_RATES})
    WHERE taxon_level IN ('class', 'order') AND taxon <> 'Unknown'
)"""
_ORDER_BY_THREAT_RATE = "ORDER BY threatened_rate DESC, n_species DESC, taxon"

TOP_THREATENED_GROUPS = f"""
SELECT taxon_level,
       row_number() OVER (PARTITION BY taxon_level {_ORDER_BY_THREAT_RATE})::INT AS rank,
       taxon, n_species, threatened_rate, threatened_pct
FROM {_RANKED_GROUPS} WHERE n_species >= 50
QUALIFY rank <= 20
"""

MOST_THREATENED_GROUP = f"""
SELECT taxon_level, size::INT AS min_species, taxon, n_species, threatened_pct
FROM {_RANKED_GROUPS} JOIN generate_series(10, 500, 10) AS sizes(size) ON n_species >= size
QUALIFY row_number() OVER (PARTITION BY taxon_level, size {_ORDER_BY_THREAT_RATE}) = 1
"""

GROUP_COMPOSITION = f"""
{WITH_FEATURES}
SELECT taxon_level, taxon, categories.category_final, ordinal, category_label,
       count(*) FILTER (members.category_final = categories.category_final) AS n_species,
       n_species / count(*) AS share
FROM {_UNPIVOTED_TAXA} AS members SEMI JOIN ({TOP_THREATENED_GROUPS}) USING (taxon_level, taxon),
     {CATEGORIES}
GROUP BY 1, 2, 3, 4, 5
"""

MOST_THREATENED_ORDER_SPECIES = f"""
{WITH_FEATURES}
SELECT row_id, scientific_name, order_final, family_final, category_final
FROM features JOIN ({TOP_THREATENED_GROUPS}) ON order_final = taxon
WHERE taxon_level = 'order' AND rank = 1
"""

COUNTRY_THREAT_PROFILE = f"""
{WITH_FEATURES},
species AS (
    SELECT scientific_name_clean, arg_min(threatened, row_id) AS threatened
    FROM features GROUP BY ALL
),
presences AS (
    SELECT upper({strip_sql("countrycode")}) AS country, scientific_name_clean, threatened,
           count(*) AS n, count(*) OVER (PARTITION BY scientific_name_clean) AS n_countries
    FROM ({VALID_OCCURRENCES}) JOIN species USING (scientific_name_clean)
    WHERE country <> '' GROUP BY country, scientific_name_clean, threatened
)
SELECT country, sum(n)::BIGINT AS n_sightings, count(*) AS n_species,
       sum(threatened)::BIGINT AS n_threatened, avg(threatened) AS threatened_rate,
       count(*) FILTER (threatened = 1 AND n_countries = 1) AS n_threatened_only_here
FROM presences GROUP BY country
"""

TAXONOMY_DOMAINS = f"""
{WITH_FEATURES},
paths AS (
    SELECT DISTINCT coalesce(class_final, 'Unknown') AS c, coalesce(order_final, 'Unknown') AS o,
           coalesce(family_final, 'Unknown') AS f
    FROM features
),
class_list AS (SELECT DISTINCT c FROM paths WHERE c <> 'Unknown'),
order_list AS (
    SELECT DISTINCT c, coalesce(o, 'Unknown') AS o
    FROM class_list LEFT JOIN (SELECT * FROM paths WHERE o <> 'Unknown') USING (c)
),
family_list AS (
    SELECT c, o, coalesce(f, 'Unknown') AS f
    FROM order_list LEFT JOIN (SELECT * FROM paths WHERE f <> 'Unknown') USING (c, o)
)
SELECT c AS class_final, o AS order_final, f AS family_final,
       dense_rank() OVER (ORDER BY c)::INT AS class_no,
       dense_rank() OVER (PARTITION BY c ORDER BY o)::INT AS order_no,
       dense_rank() OVER (PARTITION BY c, o ORDER BY f)::INT AS family_no
FROM family_list
"""


def _quintile_ctes(column: str, condition: str, group_key: str = "0") -> str:
    """Build CTEs ``cuts`` (quintile edges per group) and ``binned`` (rows with ``x``, edges, bin)."""
    return f"""
    {WITH_FEATURES},
    chosen AS (SELECT *, {group_key} AS g, {column} AS x FROM features WHERE {condition}),
    ranked AS (
        SELECT g, x, row_number() OVER rising - 1 AS i, lead(x, 1, x) OVER rising AS next_x,
               count(*) OVER (PARTITION BY g) AS n
        FROM chosen WINDOW rising AS (PARTITION BY g ORDER BY x)
    ),
    cuts AS (
        SELECT g, n, list_sort(list(DISTINCT CASE WHEN k * (n - 1) % 5 = 0 OR x = next_x THEN x
                          ELSE x + (next_x - x) * (k * (n - 1) % 5 / 5) END)) AS edges
        FROM ranked JOIN range(6) AS fifths(k) ON i = k * (n - 1) // 5
        GROUP BY g, n
    ),
    binned AS (
        SELECT *, CASE WHEN len(edges) > 1
                       THEN greatest(len([e FOR e IN edges IF e < x]) - 1, 0)::INT END AS bin
        FROM chosen JOIN cuts USING (g)
    )
    """


_RANGE_QUINTILE_CTES = _quintile_ctes("log_range_area", "range_area > 0")

RANGE_QUANTILE_BINS = f"""
{_RANGE_QUINTILE_CTES}
SELECT row_id, log_range_area, bin, edges[bin + 1] AS bin_low, edges[bin + 2] AS bin_high
FROM binned
"""

RANGE_BUCKET_PROFILE = f"""
{_RANGE_QUINTILE_CTES}
SELECT bin, count(x) AS n_species, 100 * avg(threatened) AS threatened_percentage,
       min(x) AS min_log_range, max(x) AS max_log_range,
       printf('%.1f–%.1f', min(x), max(x)) AS range_label
FROM (SELECT unnest(range(len(edges) - 1))::INT AS bin FROM cuts) LEFT JOIN binned USING (bin)
GROUP BY bin
"""

RANGE_EXTREMES = f"""
SELECT arg_min(n_species, bin) AS n_smallest,
       arg_min(threatened_percentage, bin) AS smallest_range_pct,
       arg_max(n_species, bin) AS n_largest,
       arg_max(threatened_percentage, bin) AS largest_range_pct
FROM ({RANGE_BUCKET_PROFILE})
HAVING sum(n_species) >= 5
"""

RANGE_BUCKETS_BY_CLASS = f"""
{_quintile_ctes("log_range_area", "range_area > 0 AND class_final IS NOT NULL", "class_final")}
SELECT class_final, bin, count(*) AS n_species, 100 * avg(threatened) AS threatened_percentage,
       min(x) AS min_log_range, max(x) AS max_log_range
FROM binned WHERE n >= 5 AND bin IS NOT NULL
GROUP BY 1, 2
"""

SIGHTING_SPREAD_PROFILE = f"""
{_quintile_ctes("log_gbif_geo_spread", "gbif_geo_spread > 0")}
SELECT bin, count(*) AS n_species, count(*) FILTER (range_area <= 0) AS n_unmapped,
       100 * avg(threatened) AS threatened_percentage,
       min(x) AS min_log_spread, max(x) AS max_log_spread
FROM binned WHERE bin IS NOT NULL
GROUP BY bin
"""

RANGE_HISTOGRAM = f"""
{WITH_FEATURES},
mapped AS (SELECT log_range_area AS x, threatened FROM features WHERE range_area > 0),
steps AS (
    SELECT (digit || 'e' || power)::DOUBLE AS step
    FROM (VALUES (1), (2), (5)) AS digits(digit), range(-30, 5) AS powers(power)
),
width AS (
    SELECT min(CASE WHEN span = 0 THEN 1 ELSE step END) AS step
    FROM steps, (SELECT max(x) - min(x) AS span FROM mapped) WHERE span / step <= 40
)
SELECT floor(x / step)::BIGINT AS bin_index,
       CASE threatened WHEN 1 THEN 'Threatened' ELSE 'Not threatened' END AS status,
       bin_index * step AS bin_start, (bin_index + 1) * step AS bin_end, count(*) AS n_species
FROM mapped, width
GROUP BY bin_index, status, step
"""

MAPPED_SPECIES_BY_STATUS = f"""
{WITH_FEATURES}
SELECT row_id, scientific_name, category_final, 'Threatened' AS status, log_range_area
FROM features WHERE range_area > 0 AND threatened = 1
"""


def _panel_size_sql(
    panel_name: str, query: str, total_expr: str = "coalesce(sum(n_species), 0)"
) -> str:
    return f"""
    SELECT '{panel_name}' AS panel, count(*) AS n_rows, {total_expr}::BIGINT AS total_species FROM ({query})
    """


DASHBOARD_PANEL_SIZES = " UNION ALL ".join(
    [
        _panel_size_sql("overview_kpis", OVERVIEW_KPIS),
        _panel_size_sql("category_distribution", CATEGORY_DISTRIBUTION),
        _panel_size_sql("top_threatened_groups", TOP_THREATENED_GROUPS),
        _panel_size_sql("group_composition", GROUP_COMPOSITION),
        _panel_size_sql("range_bucket_profile", RANGE_BUCKET_PROFILE),
        _panel_size_sql("range_histogram", RANGE_HISTOGRAM),
        _panel_size_sql("range_extremes", RANGE_EXTREMES, "NULL"),
        _panel_size_sql("taxonomy_domains", TAXONOMY_DOMAINS, "NULL"),
        _panel_size_sql("model_metrics", "SELECT 1 WHERE false", "NULL"),
    ]
)
