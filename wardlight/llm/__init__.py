"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix, pack and archive.

Code that runs inside tasks is pickled by value, so executors need this package's dependencies but not
the package itself. For this to work, serialized classes must not reference the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
