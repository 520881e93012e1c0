"""Operators that prepare training data for language models: filter, deduplicate, mix and tokenize.

Nothing else in ebbline depends on this package. Its executor-side code is pickled by value with each
job, so executors need numpy, pyarrow, xxhash and tokenizers, but do not need ebbline installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
