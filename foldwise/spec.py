"""Specify the key, label and feature columns of a binary classification dataset."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from foldwise.names import make_unique_name


class Slot(NamedTuple):
    """A feature vector slot: a numeric column or the one-hot indicator for a single category."""

    column: str | None
    category: str | None = None


# The intercept term, a constant 1 in every row.
INTERCEPT_SLOT = Slot(None)


@dataclass(frozen=True)
class FeatureSpec:
    """Defines the label, feature and row key columns of a table.

    Attributes:
        label: The class label column, or ``None`` for unlabelled rows.
        numeric: Numeric feature columns, in feature vector order.
        categorical: Categorical feature columns, in feature vector order. Like the label, they
            may be strings, numbers or booleans. Values are compared and sorted as exact strings.
        key: Unique, non-null integer or string column, hashed to assign splits and folds.
        classes: The negative and the positive class. If ``None``, the minority class in the
            training data is the positive class.
        non_negative: Whether negative values make a row invalid, as required by naive Bayes.
    """

    label: str | None
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    key: str | None = None
    classes: tuple[str, str] | None = None
    non_negative: bool = False

    def __post_init__(self) -> None:
        for name in ("numeric", "categorical"):
            if isinstance(getattr(self, name), list):
                object.__setattr__(self, name, tuple(getattr(self, name)))
        if self.classes is not None:
            class_names = (
                str(c).lower() if isinstance(c, bool) else str(c) for c in self.classes
            )
            object.__setattr__(self, "classes", tuple(class_names))
        if not self.features:
            raise ValueError("a feature spec needs at least one feature column")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"a column can have only one role: {self.columns}")
        if self.classes is not None and (
            len(self.classes) != 2 or len(set(self.classes)) != 2
        ):
            raise ValueError(f"classes must be two different values: {self.classes}")

    @property
    def features(self) -> list[str]:
        """Feature column names: numeric first, then categorical."""
        return [*self.numeric, *self.categorical]

    @property
    def columns(self) -> list[str]:
        """All column names in the spec: key, label, numeric features, categorical features."""
        return [name for name in (self.key, self.label) if name] + self.features

    def output_name(self, base_name: str) -> str:
        """Return an output column name that does not collide with the spec's columns."""
        return make_unique_name(base_name, self.columns)

    def unlabelled(self, key: str, *, non_negative: bool = False) -> FeatureSpec:
        """Return a spec for scoring new rows, with the same features, a new key and no label."""
        return replace(
            self, label=None, classes=None, key=key, non_negative=non_negative
        )
