"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer `doc_id` and a string `text`, and handle edge cases consistently:

- Null text is treated as an empty string, and long text is never truncated.
- Other columns pass through, but an output column overwrites an input column of the same name.
- Duplicate input rows are preserved in the output.
- An empty DataFrame produces an empty result with the usual schema.

Each operator's docstring describes how it handles null ids, duplicate ids and ties.
"""
