"""Label counting and encoding. Labels are free text, so nothing here assumes low cardinality."""

from pyspark.sql import DataFrame, Row

from rotorlens.errors import UnusableDataError
from rotorlens.functions.expressions import parse_exprs, percent
from rotorlens.functions.labels import classify_by_dictionary, classify_by_keyword
from rotorlens.operators.joins import skew_aware_join
from rotorlens.operators.ordering import with_row_index
from rotorlens.operators.sizing import measure
from rotorlens.vocabulary import CLASSES, UNKNOWN_CLASS

# Classes are imbalanced when the ratio of the largest to the smallest row count exceeds this threshold.
IMBALANCE_THRESHOLD = 1.5
_BAR_WIDTH = 50

# Limits model size: a model stores one probability per class in every node or row of weights.
MAX_MODEL_CLASSES = 1000


def normalize_labels(frames: DataFrame) -> DataFrame:
    """Keep the raw label as `label_original` and add its `dictionary_label` and its class, `label`."""
    return frames.withColumnRenamed("label", "label_original").withColumns(
        {
            "dictionary_label": classify_by_dictionary("label_original"),
            "label": classify_by_keyword("label_original"),
        }
    )


def compute_value_distribution(rows: DataFrame, *columns: str) -> DataFrame:
    """Compute the count `n` and `pct` of all rows per `column_name` and `value`, including nulls."""
    stack_args = ", ".join(f"'{column}', {column}" for column in columns)
    counts = measure(
        rows.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)")
        .groupBy("column_name", "value")
        .agg(*parse_exprs("count(*) AS n")),
        total=f"coalesce(sum(n), 0) DIV {len(columns)}",
    )
    return counts.table.selectExpr(
        "*", f"{percent('n', counts.figures['total'])} AS pct"
    )


def summarize_raw_labels(frames: DataFrame) -> DataFrame:
    """Return each distinct raw label with its class, count, and percentage of all frames and of its class."""
    counts = measure(
        frames.groupBy(*parse_exprs("label AS label_original"))
        .agg(*parse_exprs("count(*) AS n"))
        .select(
            "label_original", classify_by_keyword("label_original").alias("label"), "n"
        ),
        **{
            name: f"coalesce(sum(if(label = '{name}', n, 0)), 0)"
            for name in (*CLASSES, UNKNOWN_CLASS)
        },
    )
    class_total_cases = " ".join(
        f"WHEN '{name}' THEN {total}" for name, total in counts.figures.items()
    )
    return counts.table.selectExpr(
        "*",
        f"{percent('n', sum(counts.figures.values()))} AS pct",
        f"{percent('n', f'CASE label {class_total_cases} END')} AS pct_of_class",
    )


def count_by_class(rows: DataFrame) -> DataFrame:
    """Return the row count `n` per label, including null."""
    return rows.groupBy("label").agg(*parse_exprs("count(*) AS n"))


def few_classes(per_class: DataFrame) -> list[Row]:
    """Collect and sort a DataFrame with one row per class. Raise `UnusableDataError` above `MAX_MODEL_CLASSES` rows."""
    if len(class_rows := per_class.take(MAX_MODEL_CLASSES + 1)) > MAX_MODEL_CLASSES:
        raise UnusableDataError(
            f"There are more than {MAX_MODEL_CLASSES} labels; name the classes to learn."
        )
    return sorted(class_rows)


def distribution(rows: DataFrame) -> DataFrame:
    """Return each class's count, percentage of all rows, rank by size and text histogram bar."""
    counts = measure(count_by_class(rows), total="coalesce(sum(n), 0)")
    total = counts.figures["total"]
    labelled_df = counts.table.where("label IS NOT NULL")
    return with_row_index(
        labelled_df, [labelled_df.n.desc(), "label"], "larger", counts.n_rows
    ).selectExpr(
        "label",
        "n",
        f"{percent('n', total)} AS pct",
        "int(larger + 1) AS place",
        f"rpad(repeat('█', int({_BAR_WIDTH} * n DIV {total})), {_BAR_WIDTH}, ' ') AS bar",
    )


def imbalance(rows: DataFrame) -> DataFrame:
    """Return one row with the largest and smallest classes, their size ratio and an `imbalanced` flag."""
    min_max_exprs = (
        "min(struct(-n, label, n)) AS largest",
        "min(struct(n, label)) AS smallest",
    )
    return (
        count_by_class(rows.where("label IS NOT NULL"))
        .selectExpr("count(*) AS n_classes", *min_max_exprs)
        .selectExpr(
            "n_classes",
            *(
                f"{column}.{field} AS {column}_{field}"
                for column in ("largest", "smallest")
                for field in ("label", "n")
            ),
            "largest.n / smallest.n AS ratio",
            f"largest.n / smallest.n > {IMBALANCE_THRESHOLD}D AS imbalanced",
        )
    )


def estimate_cardinalities(rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct recordings and raw labels per class (HyperLogLog, 0.8% standard error)."""

    def approx_distinct_expr(column: str) -> str:
        # The sketch ignores empty strings, which are valid values here, so prefix every string.
        return f"hll_sketch_estimate(hll_sketch_agg(':' || {column}, 14))"

    return (
        rows.where("label IS NOT NULL")
        .groupBy("label")
        .agg(
            *parse_exprs(
                "count(*) AS n",
                f"{approx_distinct_expr('source_file')} AS n_recordings",
                f"{approx_distinct_expr('label_original')} AS n_raw_labels",
            )
        )
    )


def fit_vocabulary(rows: DataFrame) -> DataFrame:
    """Assign a `label_index` to each distinct `label`, in code point order."""
    labels = measure(rows.select("label").where("label IS NOT NULL").distinct())
    return with_row_index(labels.table, ["label"], "place", labels.n_rows).selectExpr(
        "label", "int(place) AS label_index"
    )


def encoded(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each row's `label_index`, which is null for out-of-vocabulary labels."""
    return skew_aware_join(rows, vocabulary, ["label"], "left")


def decode_labels(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `decoded_label` by looking up each row's `label_index` in the vocabulary."""
    return skew_aware_join(
        rows,
        vocabulary.withColumnRenamed("label", "decoded_label"),
        ["label_index"],
        "left",
    )
