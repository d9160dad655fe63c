"""Boosted-tree direction models: training, storage, scoring and experiments."""

from pyspark import cloudpickle

from tickframe.ml import binning, boosting, passes, trees

# These small NumPy modules are the only part of this package that runs in Python workers. They are pickled
# by value and shipped with the tasks, so executors don't need the package installed.
for _module in (binning, boosting, passes, trees):
    cloudpickle.register_pickle_by_value(_module)
