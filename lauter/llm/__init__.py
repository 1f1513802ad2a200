"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, null
text is treated as empty, each row is a separate document even if its ``doc_id`` is null or duplicated, other columns
are ignored regardless of their names, and empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
