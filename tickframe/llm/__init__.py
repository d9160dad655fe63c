"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only the columns they require,
so there are no restrictions on other column names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so worker code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
