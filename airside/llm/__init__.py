"""Operators that prepare a text corpus for training a language model.

All operators read the ``doc_id`` and ``text`` columns and handle edge cases the same way:

- Null text is treated as an empty string. A null ``doc_id`` is treated as a regular ID.
- Rows that match on both columns are the same document; rows that share only an ID are not.
- Other columns are ignored regardless of name, and filters pass them through unchanged.
- Invalid UTF-8 bytes never raise an error; they are replaced with U+FFFD when text is decoded.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
