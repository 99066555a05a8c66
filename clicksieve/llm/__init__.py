"""Text preprocessing for LLM training: cleaning, deduplication, privacy and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they return
one row per input row, treat null text as empty, and return an empty result for empty input.
Other columns pass through, except that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
