"""Configuration for training jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from rotorlens.errors import UnusableDataError
from rotorlens.functions.expressions import all_finite, text_literal
from rotorlens.vocabulary import CLASSES, FEATURES, SEED

MAX_TRAINING_ROWS = 100_000
TREE_KINDS = ("random_forest", "boosted_trees")


@dataclass(frozen=True)
class TrainingOptions:
    """Training options. Defaults to the 19 features, the four classes, a 20% test split and seed 42.

    Empty `feature_columns` selects all numeric columns, and empty `classes` selects all labels in the data.
    `max_depth` defaults to 20 for the forest and 6 for boosted trees. Both models are built in a single process
    and grow with the row count, so they are fitted on a seeded, stratified sample of at most
    `max_training_rows`. The scaler and the other models use all training rows, and every row is scored.
    """

    feature_columns: Sequence[str] = FEATURES
    classes: Sequence[str] = CLASSES
    test_share: float = 0.2
    seed: int = SEED
    max_depth: int | None = None
    max_training_rows: int = MAX_TRAINING_ROWS

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1 or self.max_training_rows < 1:
            raise UnusableDataError(
                "The test share must lie between 0 and 1, and the most training rows be positive."
            )

    @property
    def exact_test_share(self) -> Fraction:
        """`test_share` as an exact fraction, which avoids floating-point error in split sizes."""
        return Fraction(str(self.test_share))

    @property
    def is_usable(self) -> str:
        """SQL predicate for rows usable in training or testing: the label is valid and all features are finite."""
        label_condition = (
            f"IN ({', '.join(map(text_literal, self.classes))})"
            if self.classes
            else "IS NOT NULL"
        )
        return f"label {label_condition} AND {all_finite(self.feature_columns)}"

    def settings_of(self, kind: str) -> dict[str, int]:
        """Return the `fit` keyword arguments for the given model kind."""
        if kind not in TREE_KINDS:
            return {}
        depth_kwargs = {} if self.max_depth is None else {"max_depth": self.max_depth}
        return {"max_training_rows": self.max_training_rows, **depth_kwargs}


DEFAULT_OPTIONS = TrainingOptions()
