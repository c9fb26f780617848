"""Training data and the profile computed from it in a single pass."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from operator import and_

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from foldwise.concurrency import ThreadSafeCache, T
from foldwise.functions.vectors import category_code
from foldwise.learning.batches import CategoryIndexMap, assemble_vectors, index_features
from foldwise.learning.encoding import (
    OnInvalid,
    Vocabulary,
    build_encoder,
    build_slot_layout,
)
from foldwise.learning.profile import (
    Profile,
    TrainingDataError,
    sort_by_frequency,
    build_vocabulary,
)
from foldwise.operators.sampling import FOLDS, SEED, assign_folds, select_features
from foldwise.operators.validation import is_usable, filter_valid_rows
from foldwise.spec import FeatureSpec, Slot
from foldwise.workspace import materialize, materialized_for_block, persisted

# Partition size grows with the square root of the row count, between these bounds: small datasets
# should avoid the overhead of many tasks per iteration, and large partitions must fit in memory.
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 2_000_000

_MAX_CONCURRENT_FITS = 12

# Each solver iteration ends with a partial wave of tasks and idle time. Run enough concurrent fits
# to total about this many waves; a larger fit runs alone and does not compete for the cache.
_TASK_WAVES = 6

# Tells Spark ML that there are two classes, even if the data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Valid training rows with their fold assignments and data profile.

    Attributes:
        spec: The column roles, with the key and both classes resolved.
        folds: The number of validation folds, or ``None`` if the set is not used for tuning.
        workers: The maximum number of concurrent fits across all runs and folds of this set.
        block: Inside ``cached``, the resources to release on exit.
        memo: The encoders, vectors and worker semaphore shared with derived training sets.
        numbering: Inside ``cached``, the index column and values of each categorical feature.
    """

    rows: DataFrame
    spec: FeatureSpec
    profile: Profile
    on_invalid: OnInvalid
    folds: int | None
    seed: int
    workers: int
    block: ExitStack | None = None
    memo: ThreadSafeCache = field(default_factory=ThreadSafeCache)
    numbering: CategoryIndexMap | None = None

    @classmethod
    def from_rows(
        cls,
        rows: DataFrame,
        spec: FeatureSpec,
        on_invalid: str = OnInvalid.ERROR,
        *,
        folds: int | None = FOLDS,
        seed: int = SEED,
        workers: int | None = None,
    ) -> TrainingSet:
        """Profile ``rows`` and build a training set.

        Rows without a key get a surrogate key and are materialized to keep their folds stable.
        By default, fits run concurrently only to use capacity that a single fit would leave idle.
        """
        on_invalid = OnInvalid(on_invalid)
        rows = select_features(rows, spec)
        if spec.key is None:
            spec = replace(spec, key="_row_id")
            rows = materialize(rows.withColumn(spec.key, monotonically_increasing_id()))
        fold_col = spec.output_name("fold")
        if folds is None:
            rows = rows.withColumn(fold_col, lit(0))
        else:
            rows = assign_folds(rows, spec.key, folds, seed, fold_col)
        profile = Profile.measure(rows, spec, fold_col)
        if spec.classes is None:
            if (n_classes := profile.count_classes()) != 2:
                raise TrainingDataError(
                    f"{spec.label} has {n_classes} classes instead of two"
                )
            spec = replace(spec, classes=tuple(sort_by_frequency(profile.class_counts)))
        if workers is None:
            cores = rows.sparkSession.sparkContext.defaultParallelism
            workers = _get_num_workers(profile.n_rows, cores)
        return cls(
            filter_valid_rows(rows, spec),
            spec,
            profile,
            on_invalid,
            folds,
            seed,
            workers,
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying DataFrame."""
        return self.rows.sparkSession

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The distinct values of each categorical feature, by descending frequency."""
        return build_vocabulary(self.profile.totals(), self.spec)

    @property
    def slots(self) -> list[Slot]:
        """The slot layout of the feature vector."""
        return build_slot_layout(self.vocabulary, self.spec.numeric, self.on_invalid)

    @property
    def encoder(self) -> PipelineModel:
        """The preprocessing pipeline fitted on this training set."""
        return self._once(
            "encoder",
            lambda: build_encoder(
                self.rows, self.spec, self.vocabulary, self.on_invalid
            ),
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode labelled rows as the ``(label, features)`` that Spark's classifiers expect."""
        return self.encoder.transform(
            rows.select(self.spec.label, *self.spec.features)
        ).select(
            col(self.spec.output_name("label")).alias(
                "label", metadata=_BINARY_LABEL_METADATA
            ),
            col(self.spec.output_name("features")).alias("features"),
        )

    def coded(self, rows: DataFrame) -> DataFrame:
        """Apply ``index_features`` to labelled rows using this set's slot layout."""
        return index_features(rows, self.spec, self.slots, self.numbering)

    @property
    def has_both_classes(self) -> bool:
        """Whether both label classes are present."""
        return len(self.profile.class_counts) == 2

    def check_policy(self) -> None:
        """Under ``OnInvalid.ERROR``, raise on invalid rows or constant categorical features."""
        if self.on_invalid != OnInvalid.ERROR:
            return
        if self.profile.n_unusable:
            raise TrainingDataError(
                f"{self.profile.n_unusable} training rows are not usable"
            )
        constant_cols = [
            name for name, values in self.vocabulary.items() if len(values) == 1
        ]
        if constant_cols:
            raise TrainingDataError(
                f"only one category occurs in {', '.join(constant_cols)}"
            )

    def can_score(self) -> Column:
        """Return a predicate for valid labelled rows whose categories this set's models accept."""
        if self.on_invalid == OnInvalid.KEEP:
            return is_usable(self.spec)
        is_known = [
            category_code(name, values) > 0 for name, values in self.vocabulary.items()
        ]
        return reduce(and_, is_known, is_usable(self.spec))

    def count_unscorable(self, rows: DataFrame) -> int:
        """Count the rows that fail ``can_score``. The result is memoized inside ``cached``."""

        def count() -> int:
            return rows.filter(~self.can_score()).count()

        return self._once(("unscorable", rows), count) if self.block else count()

    def split_fold(self, fold: int) -> tuple[TrainingSet, DataFrame]:
        """Hold out ``fold`` and return the training split and the scorable validation rows."""
        in_fold = col(self.spec.output_name("fold")) == fold
        profile = self.profile.without_fold(fold)
        train_set = replace(self, rows=self.rows.filter(~in_fold), profile=profile)
        validation_df = self.rows.filter(in_fold)
        for name, values in self.vocabulary.items():
            unseen = sorted(set(values) - set(train_set.vocabulary[name]))
            if unseen and self.on_invalid == OnInvalid.ERROR:
                raise TrainingDataError(
                    f"only fold {fold} has the {name} {unseen[0]!r}"
                )
            if unseen and self.on_invalid == OnInvalid.SKIP:
                validation_df = validation_df.filter(
                    ~col(name).cast("string").isin(unseen)
                )
        return train_set, validation_df

    def solve(self, estimator: Estimator, vectors: DataFrame) -> Model:
        """Fit ``estimator``, blocking until a worker is available.

        Workers are shared by all runs and folds, so large grids use capacity freed by small ones.
        """
        with self.memo.get(
            ("workers", self.workers), lambda: threading.Semaphore(self.workers)
        ):
            return estimator.fit(vectors)

    @contextmanager
    def vectors(self, fits: int) -> Iterator[DataFrame | None]:
        """Yield the repartitioned rows as ``(label, features)``, encoded once for ``fits`` fits.

        The vectors are checkpointed to truncate lineage for the solver's many jobs and to make
        executor loss cost only a re-read. They are deleted after use. Inside ``cached``, callers
        with the same rows share the vectors until that context exits. Yields ``None`` if ``fits``
        is zero.
        """
        if not fits:
            yield None
        elif self.block:
            yield self._once(
                "vectors", lambda: self.block.enter_context(self._stored_vectors())
            )
        else:
            with self._stored_vectors(reused=fits > 1) as vectors:
                yield vectors

    @contextmanager
    def cached(self, enabled: bool = True) -> Iterator[TrainingSet]:
        """Repartition and cache this set for a ``with`` block. Nested blocks share the cache.

        Categorical features are indexed here, once for all folds and runs.
        """
        if self.block or not enabled:
            yield self
            return
        index_map = {
            name: (self.spec.output_name(f"_number_{position}"), values)
            for position, (name, values) in enumerate(self.vocabulary.items())
        }
        codes = {
            column: category_code(name, vocab)
            for name, (column, vocab) in index_map.items()
        }
        with ExitStack() as stack:
            rows = stack.enter_context(
                persisted(self._arranged_rows().withColumns(codes))
            )
            yield replace(
                self,
                rows=rows,
                block=stack,
                memo=ThreadSafeCache(),
                numbering=index_map,
            )

    def _arranged_rows(self) -> DataFrame:
        """Repartition and sort by key to get balanced, deterministic partitions.

        Spark ML draws its bootstrap and split samples by position. A deterministic layout makes
        seeded fits reproducible across input file layouts, clusters and executor failures.
        """
        if self.block:
            return self.rows
        key = self.spec.key
        n_partitions = _get_num_partitions(self.profile.n_rows)
        return self.rows.repartition(n_partitions, key).sortWithinPartitions(key)

    @contextmanager
    def _stored_vectors(self, reused: bool = True) -> Iterator[DataFrame]:
        rows = self._arranged_rows()
        schema = self.encode(rows).schema
        encoded_df = assemble_vectors(
            rows, self.spec, self.slots, schema, self.numbering
        )
        with (
            materialized_for_block(encoded_df) as vectors,
            persisted(vectors) if reused else nullcontext(),
        ):
            yield vectors

    def _once(self, key: Hashable, factory: Callable[[], T]) -> T:
        return self.memo.get((key, self.profile, self.spec, self.on_invalid), factory)


def _get_num_workers(n_rows: int, cores: int) -> int:
    return max(
        1,
        min(
            _MAX_CONCURRENT_FITS,
            round(_TASK_WAVES * cores / _get_num_partitions(n_rows)),
        ),
    )


def _get_num_partitions(n_rows: int) -> int:
    sqrt_partitions = math.ceil(math.sqrt(n_rows / _MIN_PARTITION_ROWS))
    return max(1, sqrt_partitions, math.ceil(n_rows / _MAX_PARTITION_ROWS))
