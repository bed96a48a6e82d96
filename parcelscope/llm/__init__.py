"""Operators that prepare text for training language models.

Nothing else in the library depends on this subpackage.
"""

from pyspark import cloudpickle

import parcelscope

# Pickle task code by value, so executors need the third-party packages but not this one.
# Any module that task code references is pickled in full; limit that to ``arrays`` and ``words``.
cloudpickle.register_pickle_by_value(parcelscope)
