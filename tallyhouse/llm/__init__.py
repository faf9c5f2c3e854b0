"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames or columns; ``queries`` applies them to the tables of a corpus. Nothing
else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors need its third-party dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
