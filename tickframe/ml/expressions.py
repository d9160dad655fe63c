"""Compile models to SQL expressions for scoring without Python workers, such as in a view or from another language."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.numbers import quoted
from tickframe.ml.trees import Ensemble, Tree


def margin_sql(model: Ensemble) -> str:
    """Generate Spark SQL for the log-odds of an up move; null unless all features, resolved by name, are finite.

    Trees are summed in order and literals keep full precision, so margins are bit-identical to ``Ensemble.margins``.
    """
    feature_exprs = [
        f"try_cast({quoted(name)} AS double)" for name in model.input_names
    ]

    def compile_node(tree: Tree, node_index: int) -> str:
        node = tree[node_index]
        if node.feature is None:
            return _literal(node.value)
        split_condition = f"{feature_exprs[node.feature]} < {_literal(node.threshold)}"
        return f"if({split_condition}, {compile_node(tree, node.left)}, {compile_node(tree, node.right)})"

    sum_expr = " + ".join(
        [_literal(model.base_margin), *(compile_node(tree, 0) for tree in model.trees)]
    )
    # A lambda keeps the projection out of whole-stage code generation, which would put all trees into one method
    # that exceeds the JVM's size limit. Spark then compiles them into many small methods instead.
    return f"if(forall(array({', '.join(feature_exprs)}), value -> abs(value) < double('inf')), {sum_expr}, NULL)"


def compiled_margin(model: Ensemble) -> Column:
    """Return ``tickframe.ml.scoring.margin`` as pure SQL. Planning and compiling 300 trees takes a few seconds."""
    return F.expr(margin_sql(model))


def _literal(value: float) -> str:
    text = repr(float(value))
    return f"{text}D" if text[-1].isdigit() else f"double('{text}')"
