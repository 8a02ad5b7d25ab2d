"""Text corpus preparation for language-model training: extraction, filtering, deduplication, packing and sharding.

Documents are rows with ``doc_id`` and ``text`` columns. All operators in this package follow these conventions:

- Null text is treated as an empty string.
- Each row is a separate document, even if its ``doc_id`` is null or duplicated, or the entire row is a duplicate.
- Other columns are ignored or passed through, regardless of name. Output columns overwrite those of the same name.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
