"""Rules that map free-text labels, file names and scores to bearing condition classes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rotorlens.functions.expressions import quoted, text_literal
from rotorlens.vocabulary import CLASSES, HEALTHY_CLASS, UNKNOWN_CLASS

# The standard test-rig labels of each class. The last digit is the motor load.
STANDARD_LABELS = {
    "Normal": ("Normal_0", "Normal_1", "Normal_2", "Normal_3"),
    "Inner_Race": ("IR_007_0", "IR_007_1", "IR_007_2", "IR_007_3"),
    "Ball": ("Ball_007_0", "Ball_007_1", "Ball_007_2", "Ball_007_3"),
    "Outer_Race": ("OR_007_6_0", "OR_007_6_1", "OR_007_6_2", "OR_007_6_3"),
}

# Keywords matched against upper-cased free-text labels. The first match wins, which matters because NORMAL contains OR.
LABEL_KEYWORDS = {
    "Normal": ("NORMAL",),
    "Inner_Race": ("IR", "INNER"),
    "Ball": ("BALL", "B_"),
    "Outer_Race": ("OR", "OUTER"),
}

# Case-sensitive keywords matched against a recording's file name. The first match wins.
FILE_NAME_KEYWORDS = {"Ball": ("B0",), "Inner_Race": ("IR",), "Outer_Race": ("OR",)}


def _match_first_rule(
    text: str, rules: dict[str, tuple[str, ...]], default: str
) -> Column:
    cases = [
        f"WHEN {' OR '.join(f'contains({text}, {text_literal(keyword)})' for keyword in keywords)} THEN {text_literal(name)}"
        for name, keywords in rules.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE {text_literal(default)} END")


def classify_by_dictionary(column: str) -> Column:
    """Look up the class of a standard label by exact match; return null for any other value."""
    entries = [
        f"'{label}', '{name}'"
        for name, labels in STANDARD_LABELS.items()
        for label in labels
    ]
    return expr(f"try_element_at(map({', '.join(entries)}), {quoted(column)})")


def classify_by_keyword(column: str) -> Column:
    """Classify a label by keyword, defaulting to Unknown. Agrees with the dictionary lookup on all standard labels."""
    return _match_first_rule(f"upper({quoted(column)})", LABEL_KEYWORDS, UNKNOWN_CLASS)


def classify_by_file_name(column: str = "source_file") -> Column:
    """Infer a recording's class from its file name, using the feature table's spelling."""
    return _match_first_rule(quoted(column), FILE_NAME_KEYWORDS, HEALTHY_CLASS)


def infer_signal_label(column: str = "source_file") -> Column:
    """Infer a recording's class from its file name, lower-cased as in the raw-signal tables."""
    return _match_first_rule(
        quoted(column),
        {name.lower(): keywords for name, keywords in FILE_NAME_KEYWORDS.items()},
        HEALTHY_CLASS.lower(),
    )


def argmax_class(columns: Sequence[str]) -> str:
    """Return SQL for the class with the highest value, choosing the first on ties. `columns` must follow `CLASSES` order."""
    cases = " ".join(
        f"WHEN {column} THEN '{name}'"
        for column, name in zip(columns, CLASSES, strict=True)
    )
    return f"CASE greatest({', '.join(columns)}) {cases} END"
