"""Operators that prepare a text corpus for training language models.

Documents are rows with a `doc_id` and a `text`. An operator reads only its documented columns.
When it also returns the input columns, new columns overwrite any with the same name and the rest
pass through unchanged. Empty input produces an empty result with the usual schema. Texts are
processed whole, so task memory is proportional to the longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
