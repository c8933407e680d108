"""Encode model inputs as feature vectors: one-hot taxa followed by scaled numeric features.

All fitted state is stored in built-in MLlib stages, so a saved model loads in any Spark application.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from taxonrisk.domain import InputError
from taxonrisk.functions.numeric import is_finite
from taxonrisk.models.inputs import TAXON_INPUTS
from taxonrisk.runtime import run_concurrently

FEATURES_COL = "features"

# The vocabulary is part of the model and is sent to every executor, so it must stay small.
MAX_TAXA = 1_000_000


def scaled_name(name: str) -> str:
    return f"z_{name}"


def _make_column_transformer(expressions: Sequence[str]) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def fit_scaler(df: DataFrame, input_cols: Sequence[str]) -> SQLTransformer:
    """Fit a stage that adds each z-score as ``z_<input>``, using the population standard deviation.

    MLlib's scaler uses the sample standard deviation instead. Constant columns scale to 0. Infinite
    values are excluded from the statistics and clipped to the finite minimum or maximum.
    """

    def build_stats_expr(name: str) -> Column:
        finite = when(is_finite(col(name)), col(name).cast("double"))
        return array(avg(finite), stddev_pop(finite), F.min(finite), F.max(finite))

    expressions = []
    for name, stats in zip(
        input_cols, df.agg(*map(build_stats_expr, input_cols)).first()
    ):
        mean, stddev, min_value, max_value = (value or 0.0 for value in stats)
        if min_value == max_value or not stddev:
            mean, stddev = min_value, 1.0
        clipped = (
            f"CASE double({name}) WHEN double('inf') THEN {max_value!r}D"
            f" WHEN double('-inf') THEN {min_value!r}D ELSE {name} END"
        )
        expressions.append(
            f"({clipped} - {mean!r}D) / {stddev!r}D AS {scaled_name(name)}"
        )
    return _make_column_transformer(expressions)


class TaxonEncoder:
    """One-hot encodes taxa: classes, then orders, then families, each in sorted order.

    An unseen taxon is encoded as an all-zero block.
    """

    def __init__(self, stages: Sequence[Transformer]):
        self.stages = list(stages)

    @classmethod
    def fit(cls, df: DataFrame, max_taxa: int = MAX_TAXA) -> "TaxonEncoder":
        """Fit the vocabulary on ``df``. Raise if the exact taxon count exceeds ``max_taxa``."""
        n_taxa = df.select(posexplode(array(*TAXON_INPUTS))).distinct().count()
        if n_taxa > max_taxa:
            raise InputError(
                f"there are {n_taxa:,} taxa to encode, but max_taxa is {max_taxa:,}"
            )
        code_cols, index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in TAXON_INPUTS]
            for suffix in ("code", "index", "hot")
        )
        # MLlib rejects an empty label and sorts labels as UTF-16. Prefixed hexadecimal UTF-8 is
        # never empty and sorts by code point.
        hex_encoder = _make_column_transformer(
            [f"'x' || hex({n}) AS {c}" for n, c in zip(TAXON_INPUTS, code_cols)]
        )
        indexer = StringIndexer(
            inputCols=code_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        )
        # The indexer gives unseen taxa the last index, which is dropped unless it is the only one.
        one_hot = OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, dropLast=n_taxa > 0
        )
        return cls(Pipeline(stages=[hex_encoder, indexer, one_hot]).fit(df).stages)

    @cached_property
    def vocabulary(self) -> dict[str, list[str]]:
        """The fitted taxa for each input column, in feature index order."""
        return {
            name: [bytes.fromhex(code[1:]).decode(errors="replace") for code in codes]
            for name, codes in zip(TAXON_INPUTS, self.stages[1].labelsArray)
        }

    @property
    def width(self) -> int:
        return sum(map(len, self.vocabulary.values()))

    def transform(self, df: DataFrame) -> DataFrame:
        return PipelineModel(self.stages).transform(df)

    def positions(self) -> list[Column]:
        """Return each input's active feature index in transformed rows; null for an unseen taxon."""
        sizes = [len(taxa) for taxa in self.vocabulary.values()]
        indices = [col(f"{name}_index").cast("int") for name in TAXON_INPUTS]
        return [
            when(index < size, index + offset)
            for index, size, offset in zip(indices, sizes, accumulate(sizes, initial=0))
        ]


class Encoder:
    """The fitted stages that turn imputed inputs into the sparse vector column ``features``."""

    def __init__(self, stages: Sequence[Transformer]):
        self.stages = list(stages)
        *taxon_stages, _, assembler = stages
        self.taxa = TaxonEncoder(taxon_stages)
        scaled_cols = assembler.getInputCols()[len(TAXON_INPUTS) :]
        self.numeric_inputs = tuple(
            name.removeprefix(scaled_name("")) for name in scaled_cols
        )

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_inputs: Sequence[str], max_taxa: int = MAX_TAXA
    ) -> "Encoder":
        taxon_encoder, scaler = run_concurrently(
            df.sparkSession,
            {
                "taxa": lambda: TaxonEncoder.fit(df, max_taxa),
                "scaler": lambda: fit_scaler(df, numeric_inputs),
            },
        ).values()
        feature_cols = [
            *taxon_encoder.stages[-1].getOutputCols(),
            *map(scaled_name, numeric_inputs),
        ]
        return cls(
            [
                *taxon_encoder.stages,
                scaler,
                VectorAssembler(inputCols=feature_cols, outputCol=FEATURES_COL),
            ]
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        return TAXON_INPUTS + self.numeric_inputs

    @property
    def width(self) -> int:
        return self.taxa.width + len(self.numeric_inputs)

    @property
    def terms(self) -> list[tuple[str, str]]:
        """The (input, taxon) pair for each feature index; the taxon is "" for numeric inputs."""
        one_hot_terms = [
            (name, taxon)
            for name, taxa in self.taxa.vocabulary.items()
            for taxon in taxa
        ]
        return one_hot_terms + [(name, "") for name in self.numeric_inputs]

    def transform(self, df: DataFrame) -> DataFrame:
        return PipelineModel(self.stages).transform(df)

    def describe_vectors(self, df: DataFrame) -> DataFrame:
        """Add each row's vector as plain columns: ``width``, ``hot_positions`` and ``scaled``."""
        return self.transform(df).select(
            *df.columns,
            lit(self.width).alias("width"),
            array_compact(array(*self.taxa.positions())).alias("hot_positions"),
            array(*map(scaled_name, self.numeric_inputs)).alias("scaled"),
        )
