"""Text preprocessing for language-model training: extraction, archiving, filtering, deduplication and tokenisation.

Document operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these conventions:

- Each input row produces one output row, with the input columns plus the operator's output columns.
  Output columns overwrite input columns of the same name; names starting with
  an underscore are reserved for temporary columns.
- Null text is treated as an empty string. Other columns, including `doc_id`, may also be null.
- Each row is a separate document: a repeated row is a duplicate and counts twice in corpus statistics.
- Empty input produces empty output with the same schema.
- Texts are processed in full, so task memory scales only with the longest single text.

Nothing else in the library imports this package.
"""
