"""Text preprocessing for language-model training: cleaning, deduplication, filtering and mixing.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and return
each row exactly once with result columns added. They all handle edge cases the same way:

- Every row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
- Null text is treated as empty, and text is never truncated.
- Other columns pass through unchanged, unless overwritten by a result column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code with the job, so executors need the third-party packages but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
