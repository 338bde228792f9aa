"""DuckDB SQL fragments shared by the `*_sql` modules. Each table is exposed as a view of the same name."""

from collections.abc import Iterable

from rotorlens.vocabulary import FEATURES


def render_for_each(
    template: str, names: Iterable[str] = FEATURES, between: str = ", "
) -> str:
    """Render the template with each `{name}` and its zero-based `{index}`, joining the results with `between`."""
    return between.join(
        template.format(name=name, index=index) for index, name in enumerate(names)
    )


def finite_or_null_sql(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal_sql(expr: str) -> str:
    """Build an expression that parses a string as a finite decimal number, or returns null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null_sql(f'TRY_CAST({expr} AS DOUBLE)')} END"


def split_lines_sql(expr: str) -> str:
    """Build an expression that splits a string into its non-empty lines."""
    return rf"list_filter(regexp_split_to_array(coalesce({expr}, ''), '\r?\n'), lambda line: line != '')"


def unpivot_features_sql(table: str, *id_columns: str) -> str:
    """Build a query that unpivots the features into `feature`, `feature_index` and a finite or null `value`."""
    select_prefix = (
        "SELECT "
        + "".join(f"{column}, " for column in id_columns)
        + "'{name}' AS feature, {index} AS feature_index, "
    )
    return render_for_each(
        select_prefix + finite_or_null_sql('"{name}"') + f" AS value FROM {table}",
        between=" UNION ALL ",
    )


def score_vectors_sql(relation: str) -> str:
    """Build a query that scores a relation (unique `id`, list `v` of the 19 features) with the saved forest."""
    return f"""
    WITH RECURSIVE scaler AS (
        SELECT list(center ORDER BY feature_index) AS centers, list(spread ORDER BY feature_index) AS spreads
        FROM scaler_params
    ), inputs AS MATERIALIZED (
        SELECT id, unnest(range(19)) AS feature_index, (unnest(v) - unnest(centers)) / unnest(spreads) AS z
        FROM {relation}, scaler
    ), tree_nodes AS MATERIALIZED (
        SELECT tree_id, unnest(range(len(nodes))) AS node, unnest(nodes, max_depth := 2) FROM forest_trees
    ), walks AS (
        SELECT id, tree_id, 0 AS node FROM {relation}, forest_trees
        UNION ALL
        SELECT id, tree_id, CASE WHEN z <= threshold THEN left_node ELSE right_node END
        FROM walks JOIN tree_nodes USING (tree_id, node) JOIN inputs USING (id, feature_index)
    ), means AS (
        SELECT id, [avg(shares[1]), avg(shares[2]), avg(shares[3]), avg(shares[4])] AS p
        FROM walks JOIN tree_nodes USING (tree_id, node) WHERE feature_index = -1 GROUP BY id
    )
    SELECT id, {CLASS_LIST}[list_position(p, list_max(p))] AS prediction, list_max(p) AS confidence,
        p[1] AS p_ball, p[2] AS p_inner_race, p[3] AS p_normal, p[4] AS p_outer_race
    FROM means"""


def amplitude_features_sql(relation: str, keys: str) -> str:
    """Build a query for the amplitude features and shape factors of column `x`, grouped by `keys`."""
    return f"""
    SELECT {keys}, count(*) AS n, avg(x) AS mean, sqrt(avg(d * d)) AS std, max(x) AS max, min(x) AS min,
        quantile_cont(x, 0.5) AS median, sqrt(avg(x * x)) AS rms,
        CASE WHEN min(x) < max(x) THEN avg(d ** 4) / avg(d * d) ** 2 - 3 END AS kurtosis,
        CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d * d) ** 1.5 END AS skewness,
        quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75, p75 - p25 AS iqr,
        sum(x * x) AS energy, avg(x * x) AS power, max(x) - min(x) AS peak_to_peak, avg(d * d) AS variance,
        max(abs(x)) / nullif(rms, 0) AS crest_factor, rms / nullif(avg(abs(x)), 0) AS shape_factor,
        max(abs(x)) / nullif(avg(abs(x)), 0) AS impulse_factor
    FROM (
        SELECT *, shifted - avg(shifted) OVER (PARTITION BY {keys}) AS d
        FROM (SELECT *, x - min(x) OVER (PARTITION BY {keys}) AS shifted FROM {relation})
    ) GROUP BY {keys}"""


def matrix_features_sql(cells: str, keys: str) -> str:
    """Build a query for the 19 features of matrix cells (row `r`, column `c`, value `x`), grouped by `keys`."""
    axis_stats_template = """
        SELECT {keys}, avg(m) AS {name}_mean, stddev_pop(m) AS {name}_std, max(m) AS {name}_max
        FROM (SELECT {keys}, favg(x) AS m FROM {cells} GROUP BY {keys}, {axis}) GROUP BY {keys}"""
    return f"""
    SELECT {keys}, {FEATURE_COLUMNS} FROM ({amplitude_features_sql(cells, keys)})
    JOIN ({axis_stats_template.format(keys=keys, cells=cells, name="spectral", axis="r")}) USING ({keys})
    JOIN ({axis_stats_template.format(keys=keys, cells=cells, name="temporal", axis="c")}) USING ({keys})"""


CLASS_LIST = "['Ball', 'Inner_Race', 'Normal', 'Outer_Race']"
FEATURE_COLUMNS = render_for_each('"{name}"')
IS_COMPLETE = render_for_each('isfinite("{name}")', between=" AND ")
USABLE_ROWS = (
    f"SELECT * FROM feature_rows WHERE {IS_COMPLETE} AND label IN {CLASS_LIST}"
)

FILE_CLASS = """CASE WHEN contains(source_file, 'B0') THEN 'Ball' WHEN contains(source_file, 'IR') THEN 'Inner_Race'
    WHEN contains(source_file, 'OR') THEN 'Outer_Race' ELSE 'Normal' END"""
SAMPLES = (
    "SELECT DISTINCT source_file, pos, value AS x FROM signals WHERE isfinite(value)"
)
FRAME_CELLS = f"""
    SELECT source_file, pos // 1024 AS frame_id, pos % 1024 // 32 AS r, pos % 32 AS c, x FROM ({SAMPLES})
    QUALIFY count(*) OVER (PARTITION BY source_file, pos // 1024) = 1024"""
VALID_SAMPLE_RATES = (
    "SELECT source_file, sample_rate_hz FROM recordings WHERE sample_rate_hz > 0"
)
