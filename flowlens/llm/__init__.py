"""Text corpus preparation for language model training: cleaning, deduplication, mixing and tokenization.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless its docstring says otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, even with a null or duplicate ``doc_id``, so empty input gives empty output;
- other columns, regardless of name, are ignored by reporting operators and passed through by filtering operators.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
