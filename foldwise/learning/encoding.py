"""Preprocessing pipeline: index, one-hot encode and assemble the features, and index the label.

The feature vector holds one one-hot block per categorical column, then the unscaled numerics.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from enum import Enum
from itertools import accumulate

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from foldwise.frames import local_frame
from foldwise.functions.literals import nested_literal
from foldwise.functions.vectors import get_active_slots
from foldwise.operators.vocabulary import CATEGORY_KEY, fit_vocabulary
from foldwise.spec import FeatureSpec, Slot

Vocabulary = Mapping[str, Sequence[str]]

# Spark ML names slots after their categories and rejects empty names, so the pipeline adds
# this prefix to every value. This makes the empty string a valid category.
_CATEGORY_PREFIX = "="

# Name prefixes for the intermediate columns derived from each categorical column.
_PREFIXED_COL_PREFIX = "_marked_"
_INDEX_COL_PREFIX = "_index_"
_ONE_HOT_COL_PREFIX = "_onehot_"

_SLOT_SCHEMA = """slot INT, column_name STRING, category STRING,
    n_nonzero BIGINT, mean_value DOUBLE, std_value DOUBLE"""


class OnInvalid(str, Enum):
    """Policy for handling invalid rows and categories not seen during training.

    ``ERROR`` fails on either. ``SKIP`` drops the affected rows. ``KEEP`` drops invalid training
    rows but scores every row whose numeric values are finite. Null and unseen categories are then
    encoded as all zeros, so the rarest known category, normally all zeros, gets its own slot.
    The policy is saved with the model.
    """

    ERROR = "error"
    SKIP = "skip"
    KEEP = "keep"


def build_slot_layout(
    vocabulary: Vocabulary, numeric_cols: Sequence[str], on_invalid: str
) -> list[Slot]:
    """Return the source column and category of each feature vector slot."""
    category_slice = slice(None) if on_invalid == OnInvalid.KEEP else slice(-1)
    indicators = [
        Slot(name, value)
        for name in vocabulary
        for value in vocabulary[name][category_slice]
    ]
    return [*indicators, *map(Slot, numeric_cols)]


def build_encoder(
    rows: DataFrame, spec: FeatureSpec, vocabulary: Vocabulary, on_invalid: OnInvalid
) -> PipelineModel:
    """Build the pipeline that adds ``features`` and ``label`` (null for unlabelled rows).

    An output name that collides with a spec column gets a trailing underscore. Only the schema of
    ``rows`` is used: the vocabulary is already known, so no stage triggers a Spark job.
    """
    stages: list[Transformer] = [_build_preprocessor(spec, on_invalid)]
    encoded_cols = {
        slot.column for slot in build_slot_layout(vocabulary, (), on_invalid)
    }
    one_hot_cols = {
        _INDEX_COL_PREFIX + name: _ONE_HOT_COL_PREFIX + name
        for name in vocabulary
        if name in encoded_cols
    }
    if vocabulary:
        stages.append(
            _build_category_indexer(rows.sparkSession, vocabulary, on_invalid)
        )
    if one_hot_cols:
        encoder = OneHotEncoder(
            inputCols=list(one_hot_cols), outputCols=list(one_hot_cols.values())
        )
        stages.append(encoder.fit(PipelineModel(stages).transform(rows)))
    feature_cols = [*one_hot_cols.values(), *spec.numeric]
    stages.append(
        VectorAssembler(inputCols=feature_cols, outputCol=spec.output_name("features"))
    )
    return PipelineModel(stages)


def _build_preprocessor(spec: FeatureSpec, on_invalid: OnInvalid) -> SQLTransformer:
    """Build the stage that indexes the label, prefixes categories and filters invalid numerics."""
    prefix_exprs = [
        f"'{_CATEGORY_PREFIX}' || string(_row.`{c}`) AS `{_PREFIXED_COL_PREFIX}{c}`"
        for c in spec.categorical
    ]
    conditions = ["true"]
    if on_invalid != OnInvalid.ERROR:
        conditions += [
            f"abs(double(`{name}`)) < double('inf')" for name in spec.numeric
        ]
    if on_invalid == OnInvalid.SKIP and spec.non_negative:
        conditions += [f"`{name}` >= 0" for name in spec.numeric]
    negative, positive = (
        c.replace("\\", "\\\\").replace("'", "\\'") for c in spec.classes
    )
    label_expr = f"CASE _class WHEN '{negative}' THEN 0D WHEN '{positive}' THEN 1D END"
    # An input column takes precedence over a lateral alias, so the NULL is only a fallback.
    statement = f"""
        SELECT {", ".join(["_row.*", *prefix_exprs])}, {label_expr} AS `{spec.output_name("label")}`
        FROM (SELECT struct(*) AS _row, NULL AS `{spec.label}`, string(`{spec.label}`) AS _class
              FROM __THIS__ WHERE {" AND ".join(conditions)})
    """
    return SQLTransformer(statement=statement)


def _build_category_indexer(
    spark: SparkSession, vocabulary: Vocabulary, on_invalid: OnInvalid
) -> StringIndexerModel:
    # ``from_arrays_of_labels`` pads shorter vocabularies with nulls, which would become categories,
    # and makes one JVM call per value. Send each vocabulary as a single delimited string instead.
    separator = uuid.uuid4().hex
    splitter = spark._jvm.java.util.regex.Pattern.compile(separator)
    labels = spark.sparkContext._gateway.new_array(
        spark._jvm.java.lang.String, len(vocabulary), 0
    )
    for col_index, values in enumerate(vocabulary.values()):
        if values:
            labels[col_index] = splitter.split(
                separator.join(_CATEGORY_PREFIX + value for value in values)
            )
    return (
        StringIndexerModel(
            spark._jvm.org.apache.spark.ml.feature.StringIndexerModel(labels)
        )
        .setInputCols([_PREFIXED_COL_PREFIX + name for name in vocabulary])
        .setOutputCols([_INDEX_COL_PREFIX + name for name in vocabulary])
        .setHandleInvalid(on_invalid.value)
    )


def get_slot_layout(model: PipelineModel) -> list[Slot]:
    """Return the slots of a fitted or loaded pipeline that starts with ``build_encoder`` stages."""
    assembler = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    )
    indexer = model.stages[1]
    if not isinstance(indexer, StringIndexerModel):
        return list(map(Slot, assembler.getInputCols()))
    vocabulary = {
        input_col.removeprefix(_PREFIXED_COL_PREFIX): [
            value.removeprefix(_CATEGORY_PREFIX) for value in values
        ]
        for input_col, values in zip(indexer.getInputCols(), indexer.labelsArray)
    }
    one_hot_cols = {_ONE_HOT_COL_PREFIX + name for name in vocabulary}
    numeric_cols = [
        name for name in assembler.getInputCols() if name not in one_hot_cols
    ]
    return build_slot_layout(vocabulary, numeric_cols, indexer.getHandleInvalid())


def explode_nonzero_slots(encoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode ``features`` into one ``(*keep, slot, slot_value)`` row per non-zero value."""
    return encoded_df.select(*keep, inline(get_active_slots(col("features")))).filter(
        "slot_value != 0"
    )


def describe_slots(train_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return each slot's column, category, non-zero count, mean and sample standard deviation.

    Indicator statistics are derived from counts, without building vectors or collecting categories.
    """
    agg_exprs = [
        struct(count_if(col(name) != 0), avg(col(name).cast("double")), F.stddev(name))
        for name in spec.numeric
    ]
    n_total, *numeric_stats = train_df.agg(count("*"), *agg_exprs).first()
    indicators_df, n_indicators = _describe_indicators(
        train_df, spec.categorical, n_total
    )
    numeric_rows = [
        (slot, name, None, *stats)
        for slot, (name, stats) in enumerate(
            zip(spec.numeric, numeric_stats), start=n_indicators
        )
    ]
    return local_frame(train_df.sparkSession, numeric_rows, _SLOT_SCHEMA).union(
        indicators_df
    )


def _describe_indicators(
    rows: DataFrame, columns: Sequence[str], n_total: int
) -> tuple[DataFrame, int]:
    if not columns:
        return local_frame(rows.sparkSession, [], _SLOT_SCHEMA), 0
    vocab_df = fit_vocabulary(rows, columns)
    max_index = dict(vocab_df.groupBy("column_name").max("category_index").collect())
    offsets = list(accumulate((max_index.get(name, 0) for name in columns), initial=0))
    bounds_by_col = {name: offsets[i : i + 2] for i, name in enumerate(columns)}
    bounds = nested_literal(bounds_by_col, "MAP<STRING, ARRAY<INT>>")[
        col("column_name")
    ]
    slot = bounds[0] + col("category_index")
    n_nonzero = col("n_rows")
    stddev = sqrt(
        try_divide(n_nonzero / n_total * (n_total - n_nonzero), lit(n_total - 1))
    )
    stats_df = vocab_df.filter(slot < bounds[1]).select(
        slot, *CATEGORY_KEY, n_nonzero, n_nonzero / n_total, stddev
    )
    return stats_df, offsets[-1]
