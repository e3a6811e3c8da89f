"""Corpus preprocessing for language model training: filtering, scanning, deduplication and sequence packing.

Every operator takes a DataFrame of documents with `doc_id` (integer) and `text` columns. Unless documented
otherwise:

- null text is treated as empty, and long texts are never truncated;
- `doc_id` may be null or duplicated. Each input row gets its own result, and null ids sort last;
- empty input produces an empty result with the usual schema;
- other columns are ignored. Operators that return documents pass these columns through, except that an
  output column overwrites an input column of the same name.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
