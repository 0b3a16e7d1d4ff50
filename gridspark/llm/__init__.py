"""Text and embedding preprocessing for language model training data.

Nothing else in the library imports this package. Its operators follow these conventions:

- Documents have an integer `doc_id` and a `text`; vectors an integer `vec_id` and an `embedding`.
- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are processed whole. A task handles a few megabytes at a time, or a single larger text.
  To enforce this, `spark.sql.execution.arrow.maxBytesPerBatch` is lowered unless already set.
- Extra columns never affect a result. If an operator passes them through, its output columns
  overwrite any with the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written to the shared checkpoint directory, so losing an executor only
  reruns its tasks. Both sides of a skewed join are materialized first so Spark can split hot keys.
"""
