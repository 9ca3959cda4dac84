"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Output columns overwrite existing columns of the same name. Extra columns never affect the result.
"""
