"""The direction classifier as a ``pyspark.ml`` stage, for use in a ``Pipeline`` or with MLlib's tuning tools."""

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tickframe.functions.numbers import quoted
from tickframe.ml.boosting import BoostingParams
from tickframe.ml.scoring import add_predictions, require_inputs
from tickframe.ml.training import fit_model
from tickframe.ml.trees import Ensemble, Node
from tickframe.operators.splits import filter_valid_rows
from tickframe.schemas import KEY_COLUMNS, LABEL, MODEL_INPUTS

# Maps each ``BoostingParams`` field to its MLlib param name.
_FIELD_TO_PARAM = {
    "n_trees": "maxIter",
    "depth": "maxDepth",
    "learning_rate": "stepSize",
    "row_share": "subsamplingRate",
    "input_share": "inputSamplingRate",
    "l2": "regParam",
    "min_child_weight": "minChildWeight",
    "n_bins": "maxBins",
    "seed": "seed",
}


def _param(name: str, doc: str, converter=TypeConverters.toFloat) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class DirectionModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``y_proba_up`` and ``y_pred``, null for rows with a missing feature value. Raises if a column is missing."""

    trees = _param(
        "trees",
        "the input names, base margin and trees as JSON",
        TypeConverters.toString,
    )

    def __init__(self, ensemble: Ensemble | None = None):
        super().__init__()
        if ensemble is not None:
            self.set(self.trees, json.dumps(ensemble))

    @property
    def ensemble(self) -> Ensemble:
        """The deserialized ``Ensemble``, which can be saved to a ``ModelStore``."""
        input_names, base_margin, trees = json.loads(self.getOrDefault(self.trees))
        return Ensemble(
            tuple(input_names),
            base_margin,
            [[Node(*node) for node in tree] for tree in trees],
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_predictions(dataset, self.ensemble)


class DirectionClassifier(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits boosted trees on the rows whose ``inputCols`` are finite and whose label is 0 or 1.

    Features are resolved by name, so no ``VectorAssembler`` is needed. Rows must have the sampling keys ``asset`` and
    ``ts``. Params are passed as keyword arguments, and default to ``BoostingParams`` and the feature table's columns.
    """

    maxDepth = _param("maxDepth", "levels of splits in a tree", TypeConverters.toInt)
    maxBins = _param(
        "maxBins",
        "bins into which each input is cut, at most 256",
        TypeConverters.toInt,
    )
    subsamplingRate = _param(
        "subsamplingRate", "share of the rows that each tree is fitted on"
    )
    inputSamplingRate = _param(
        "inputSamplingRate", "share of the inputs that each tree may use"
    )
    regParam = _param("regParam", "L2 penalty on leaf values")
    minChildWeight = _param(
        "minChildWeight", "least sum of hessians on each side of a split"
    )

    def __init__(self, **params: object):
        super().__init__()
        defaults = {
            _FIELD_TO_PARAM[field]: value
            for field, value in asdict(BoostingParams()).items()
        }
        self._setDefault(inputCols=list(MODEL_INPUTS), labelCol=LABEL, **defaults)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> DirectionModel:
        input_cols = self.getInputCols()
        label_col = self.getLabelCol()
        require_inputs(input_cols, dataset.columns)
        if {label_col, LABEL} & set(input_cols):
            raise ValueError("A label can't be an input")
        params = BoostingParams(
            **{
                field: self.getOrDefault(name)
                for field, name in _FIELD_TO_PARAM.items()
            }
        )
        valid_df = filter_valid_rows(dataset, input_cols, label_col)
        train_df = valid_df.selectExpr(
            *KEY_COLUMNS,
            *map(quoted, input_cols),
            f"int({quoted(label_col)}) AS {LABEL}",
        )
        return DirectionModel(fit_model(train_df, params, input_cols))
