"""DuckDB SQL for the model preparation steps that involve no random sampling."""

from taxonrisk.queries.features_sql import WITH_FEATURES
from taxonrisk.queries.reports_sql import TAXONOMY_DOMAINS
from taxonrisk.queries.scores_sql import BINARY_METRIC_EXPRS

_NUMERIC_INPUTS = """
    log_range_area log_range_length log_num_spatial_records has_marine has_terrestrial
    has_freshwater yrcompiled log_gbif_occurrence_count log_gbif_country_count log_gbif_geo_spread
""".split()

_TAXON_COLUMNS = """
    coalesce(class_final, 'Unknown') AS class_final,
    coalesce(order_final, 'Unknown') AS order_final,
    coalesce(family_final, 'Unknown') AS family_final
"""

INPUT_COLUMNS = ", ".join([_TAXON_COLUMNS, *_NUMERIC_INPUTS])

MODEL_INPUT = (
    f"{WITH_FEATURES} SELECT row_id, {INPUT_COLUMNS}, threatened FROM features"
)

ONE_HOT_ENCODE = f"""
WITH vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY block, taxon) - 1)::INT AS place
    FROM (
        SELECT DISTINCT unnest([1, 2, 3]) AS block,
               unnest([class_final, order_final, family_final]) AS taxon
        FROM ({MODEL_INPUT})
    )
)
SELECT scenario_id, (SELECT count(*)::INT FROM vocabulary) AS width,
       (SELECT place FROM vocabulary WHERE block = 1 AND taxon = class_final) AS class_position,
       (SELECT place FROM vocabulary WHERE block = 2 AND taxon = order_final) AS order_position,
       (SELECT place FROM vocabulary WHERE block = 3 AND taxon = family_final) AS family_position
FROM (SELECT scenario_id, {_TAXON_COLUMNS} FROM scenarios)
"""


def _standardize_sql(name: str) -> str:
    return f"""
    coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS z_{name}
    """


STANDARDIZE_NUMERIC = f"""
SELECT row_id, {", ".join(map(_standardize_sql, _NUMERIC_INPUTS))} FROM ({MODEL_INPUT})
"""

SPLIT_SIZES = f"""
{WITH_FEATURES},
claims AS (
    SELECT threatened, count(*) AS m, sum(m) OVER () AS n, (n + 4) // 5 AS t,
           t * m // n AS whole, t * m % n AS remainder
    FROM features GROUP BY threatened
)
SELECT threatened,
       (whole + (row_number() OVER (ORDER BY remainder DESC, threatened)
                 <= t - sum(whole) OVER ())::INT)::BIGINT AS n_test,
       m - n_test AS n_train
FROM claims
"""

BALANCED_WEIGHTS = f"""
SELECT threatened, n_train, sum(n_train) OVER () / (n_train * count(*) OVER ()) AS weight
FROM ({SPLIT_SIZES}) WHERE n_train > 0
"""

MAJORITY_BASELINE = f"""
WITH sizes AS (
    SELECT coalesce(sum(n_train * (2 * threatened - 1)) > 0, false)::INT AS predicted,
           coalesce(sum(n_test * threatened), 0)::BIGINT AS positives,
           coalesce(sum(n_test * (1 - threatened)), 0)::BIGINT AS negatives
    FROM ({SPLIT_SIZES})
)
SELECT 'Majority Baseline' AS model, predicted,
       predicted * positives AS tp, predicted * negatives AS fp,
       positives - tp AS fn, negatives - fp AS tn,
       {BINARY_METRIC_EXPRS}, NULL::DOUBLE AS roc_auc
FROM sizes
"""


def _out_of_range_sql(name: str, upper_bound: str) -> str:
    return f"if(NOT isnan({name}::DOUBLE) AND {name} NOT BETWEEN 0 AND {upper_bound}, '{name}', NULL)"


SCENARIO_VALIDATION = f"""
WITH offered AS ({TAXONOMY_DOMAINS}),
judged AS (
    SELECT scenario_id,
           CASE WHEN c NOT IN (SELECT class_final FROM offered) THEN 'class'
                WHEN [c, o] NOT IN (SELECT [class_final, order_final] FROM offered) THEN 'order'
                WHEN [c, o, f] NOT IN (SELECT [class_final, order_final, family_final] FROM offered)
                THEN 'family' END AS taxonomy_fault,
           nullif(concat_ws(',',
               {_out_of_range_sql("log_range_area", "12")}, {_out_of_range_sql("log_range_length", "15")},
               {_out_of_range_sql("log_num_spatial_records", "8")}, {_out_of_range_sql("yrcompiled", "2030")},
               {_out_of_range_sql("has_marine", "1")}, {_out_of_range_sql("has_terrestrial", "1")},
               {_out_of_range_sql("has_freshwater", "1")}, {_out_of_range_sql("occurrence_count", "1.7e308")},
               {_out_of_range_sql("country_count", "1.7e308")}, {_out_of_range_sql("geo_spread", "1.7e308")}
           ), '') AS bad_numbers
    FROM (
        SELECT *, coalesce(class_final, 'Unknown') AS c, coalesce(order_final, 'Unknown') AS o,
               coalesce(family_final, 'Unknown') AS f
        FROM scenarios
    )
)
SELECT *, taxonomy_fault IS NULL AND bad_numbers IS NULL AS accepted FROM judged
"""
