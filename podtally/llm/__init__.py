"""Operators that turn a text corpus into training data for language models.

All operators take documents with ``doc_id`` and ``text`` columns and handle edge cases alike:

- Null text is treated as an empty string, and empty input produces an empty result.
- Other columns are ignored or passed through, regardless of their names.
- Documents are identified by the composite key of id and text. Rows that match on both are one
  document and get the same result. Rows that share only an id, or have a null id, are separate
  documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
