"""Text corpus preprocessing for LLM training: filtering, deduplication, scrubbing and tokenization.

Nothing else in the library depends on this subpackage. Its executor-side code is pickled by value,
so executors need its third-party dependencies installed but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
