"""Text preprocessing for LLM training: filtering, deduplication, tokenization and chat formatting.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and return
every input row with result columns added. They all handle edge cases the same way:

- Null text is treated as an empty string, and empty input produces empty output.
- Extra columns are passed through. A column with the same name as a result column is overwritten.
- Rows with the same id and text are treated as one document and all receive its result.
- Rows with a null id are excluded from comparisons between documents.
"""
